SELECT
  year,
  club,
  game_version,
  num_players,
  CAST(round(CAST(overall_ratings AS DOUBLE) / num_players) AS BIGINT) AS overall_ratings,
  CAST(round(CAST(potential_ratings AS DOUBLE) / num_players) AS BIGINT) AS potential_ratings,
  CAST(round(CAST(pace_ratings AS DOUBLE) / num_players) AS BIGINT) AS pace_ratings,
  CAST(round(CAST(shooting_ratings AS DOUBLE) / num_players) AS BIGINT) AS shooting_ratings,
  CAST(round(CAST(passing_ratings AS DOUBLE) / num_players) AS BIGINT) AS passing_ratings,
  CAST(round(CAST(dribbling_ratings AS DOUBLE) / num_players) AS BIGINT) AS dribbling_ratings,
  CAST(round(CAST(defending_ratings AS DOUBLE) / num_players) AS BIGINT) AS defending_ratings,
  CAST(round(CAST(physical_ratings AS DOUBLE) / num_players) AS BIGINT) AS physical_ratings,
  CAST(round(CAST(country_ratings AS DOUBLE) / num_players) AS BIGINT) AS country_ratings,
  CASE WHEN wages_money <> 0 THEN CAST(round(CAST(wages_money AS DOUBLE) / num_players) AS BIGINT) END AS wages_money,
  CASE WHEN values_money <> 0 THEN CAST(round(CAST(values_money AS DOUBLE) / num_players) AS BIGINT) END AS values_money,
  num_european_players AS european_players,
  num_asian_players AS asian_players,
  num_samerican_players AS samerican_players,
  num_namerican_players AS namerican_players,
  num_african_players AS african_players,
  num_oceania_players AS oceania_players
FROM merged
