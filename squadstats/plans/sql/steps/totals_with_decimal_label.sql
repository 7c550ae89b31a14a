SELECT * REPLACE ('GAME ' || printf('%.1f', CAST(year + 1 AS DOUBLE)) AS game_version)
FROM labelled
