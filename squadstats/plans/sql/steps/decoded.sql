SELECT
  *,
  CASE
    WHEN NOT is_object THEN 'json'
    WHEN NOT coalesce(regexp_full_match(team_year_text, '(?s)(.+)!([0-9]{4})'), false) THEN 'key'
    WHEN NOT (potential IS NOT NULL AND overall IS NOT NULL AND pace IS NOT NULL AND defending IS NOT NULL AND shooting IS NOT NULL AND passing IS NOT NULL AND dribbling IS NOT NULL AND physical IS NOT NULL AND wages IS NOT NULL AND country IS NOT NULL AND flags_ok) THEN 'number'
  END AS reason,
  regexp_extract(team_year_text, '(?s)^(.+)!([0-9]{4})$', 1) AS club,
  TRY_CAST(regexp_extract(team_year_text, '(?s)^(.+)!([0-9]{4})$', 2) AS INTEGER) AS year
FROM fields
