SELECT
  country_full || substr(rank_date, 1, 4) AS country_year,
  CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS id,
  CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank,
  country_full AS nationality,
  country_abrv,
  CASE WHEN regexp_full_match(trim(total_points), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_points) AS INTEGER) END AS total_points,
  CASE WHEN regexp_full_match(trim(previous_points), '[+-]?[0-9]+') THEN TRY_CAST(trim(previous_points) AS INTEGER) END AS previous_points,
  CASE WHEN regexp_full_match(trim(rank_change), '[+-]?[0-9]+') THEN TRY_CAST(trim(rank_change) AS INTEGER) END AS rank_change,
  confederation,
  CASE WHEN regexp_full_match(trim(substr(rank_date, 1, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(rank_date, 1, 4)) AS INTEGER) END AS year
FROM ranking_releases
