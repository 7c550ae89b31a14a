SELECT
  nationality || year AS country_year,
  CASE WHEN regexp_full_match(trim(row_index), '[+-]?[0-9]+') THEN TRY_CAST(trim(row_index) AS BIGINT) END AS row_index,
  id,
  name,
  CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
  nationality,
  CASE WHEN regexp_full_match(trim(overall), '[+-]?[0-9]+') THEN TRY_CAST(trim(overall) AS INTEGER) END AS overall,
  CASE WHEN regexp_full_match(trim(potential), '[+-]?[0-9]+') THEN TRY_CAST(trim(potential) AS INTEGER) END AS potential,
  club,
  CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS value,
  CASE WHEN regexp_full_match(trim(wage), '[+-]?[0-9]+') THEN TRY_CAST(trim(wage) AS INTEGER) END AS wage,
  CASE WHEN regexp_full_match(trim(pac), '[+-]?[0-9]+') THEN TRY_CAST(trim(pac) AS INTEGER) END AS pac,
  CASE WHEN regexp_full_match(trim(sho), '[+-]?[0-9]+') THEN TRY_CAST(trim(sho) AS INTEGER) END AS sho,
  CASE WHEN regexp_full_match(trim(pas), '[+-]?[0-9]+') THEN TRY_CAST(trim(pas) AS INTEGER) END AS pas,
  CASE WHEN regexp_full_match(trim(dri), '[+-]?[0-9]+') THEN TRY_CAST(trim(dri) AS INTEGER) END AS dri,
  CASE WHEN regexp_full_match(trim(def), '[+-]?[0-9]+') THEN TRY_CAST(trim(def) AS INTEGER) END AS def,
  CASE WHEN regexp_full_match(trim(phy), '[+-]?[0-9]+') THEN TRY_CAST(trim(phy) AS INTEGER) END AS phy,
  game_version,
  CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year
FROM scraped_players
WHERE club IS NOT NULL AND club NOT IN ('', '111648', '113974', '114912')
