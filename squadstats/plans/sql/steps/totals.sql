SELECT
  club || '!' || CAST(year AS VARCHAR) AS team_year,
  club,
  year,
  CAST(count(*) AS BIGINT) AS num_players,
  CAST(sum(wage) AS BIGINT) AS sum_wages_thousands,
  CAST(round_even(sum(value), 0) AS BIGINT) AS sum_player_values_millions,
  CAST(sum(overall) AS BIGINT) AS overall_ratings,
  CAST(sum(potential) AS BIGINT) AS potential_ratings,
  CAST(sum(pac) AS BIGINT) AS pace_ratings,
  CAST(sum(sho) AS BIGINT) AS shooting_ratings,
  CAST(sum(pas) AS BIGINT) AS passing_ratings,
  CAST(sum(dri) AS BIGINT) AS dribbling_ratings,
  CAST(sum(def) AS BIGINT) AS defending_ratings,
  CAST(sum(phy) AS BIGINT) AS physical_ratings,
  CAST(count(*) FILTER (WHERE confederation = 'UEFA') AS BIGINT) AS num_european_players,
  CAST(count(*) FILTER (WHERE confederation = 'AFC') AS BIGINT) AS num_asian_players,
  CAST(count(*) FILTER (WHERE confederation = 'CONMEBOL') AS BIGINT) AS num_samerican_players,
  CAST(count(*) FILTER (WHERE confederation = 'CONCACAF') AS BIGINT) AS num_namerican_players,
  CAST(count(*) FILTER (WHERE confederation = 'CAF') AS BIGINT) AS num_african_players,
  CAST(count(*) FILTER (WHERE confederation = 'OFC') AS BIGINT) AS num_oceania_players,
  CAST(sum(rank) AS BIGINT) AS country_ratings,
  'GAME ' || lpad(CAST((year + 1) % 100 AS VARCHAR), 2, '0') AS game_version
FROM enriched
GROUP BY club, year
