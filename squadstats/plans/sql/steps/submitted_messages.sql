SELECT
  submission_id AS msg_offset,
  submitted_at,
  json_object(
    'team_year', CASE WHEN team IS NOT NULL AND year IS NOT NULL THEN team || '!' || year END,
    'european', coalesce(length(european) > 0, false), 'african', coalesce(length(african) > 0, false), 'namerican', coalesce(length(namerican) > 0, false), 'samerican', coalesce(length(samerican) > 0, false), 'asian', coalesce(length(asian) > 0, false), 'oceania', coalesce(length(oceania) > 0, false),
    'potential', potential, 'overall', overall, 'pace', pace, 'defending', defending, 'shooting', shooting, 'passing', passing, 'dribbling', dribbling, 'physical', physical, 'wages', wages, 'country', country
  ) AS value
FROM submissions
