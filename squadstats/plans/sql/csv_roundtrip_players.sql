-- A landed CSV cannot tell empty text from a missing value.
SELECT nullif(row_index, '') AS row_index, nullif(id, '') AS id, nullif(name, '') AS name, nullif(age, '') AS age, nullif(nationality, '') AS nationality, nullif(overall, '') AS overall, nullif(potential, '') AS potential, nullif(club, '') AS club, nullif(value, '') AS value, nullif(wage, '') AS wage, nullif(pac, '') AS pac, nullif(sho, '') AS sho, nullif(pas, '') AS pas, nullif(dri, '') AS dri, nullif(def, '') AS def, nullif(phy, '') AS phy, nullif(game_version, '') AS game_version, nullif(year, '') AS year
FROM scraped_players
