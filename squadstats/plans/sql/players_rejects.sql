SELECT CASE WHEN regexp_full_match(trim(row_index), '[+-]?[0-9]+') THEN TRY_CAST(trim(row_index) AS BIGINT) END AS row_index, club
FROM scraped_players
WHERE NOT (club IS NOT NULL AND club NOT IN ('', '111648', '113974', '114912'))
