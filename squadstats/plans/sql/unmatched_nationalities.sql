-- steps: players, rankings, best
SELECT nationality, year, CAST(count(*) AS BIGINT) AS num_rows
FROM players
WHERE country_year NOT IN (SELECT country_year FROM best)
GROUP BY nationality, year
