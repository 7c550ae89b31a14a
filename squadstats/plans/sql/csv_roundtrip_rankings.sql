-- A landed CSV cannot tell empty text from a missing value.
SELECT nullif(id, '') AS id, nullif(rank, '') AS rank, nullif(country_full, '') AS country_full, nullif(country_abrv, '') AS country_abrv, nullif(total_points, '') AS total_points, nullif(previous_points, '') AS previous_points, nullif(rank_change, '') AS rank_change, nullif(confederation, '') AS confederation, nullif(rank_date, '') AS rank_date
FROM ranking_releases
