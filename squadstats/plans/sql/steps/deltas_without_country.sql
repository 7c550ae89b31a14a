SELECT * REPLACE (CAST(NULL AS BIGINT) AS country_ratings)
FROM all_deltas
