-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded
SELECT club || '!' || CAST(year AS VARCHAR) AS team_year, club, year, CAST(count(*) AS BIGINT) AS num_events
FROM decoded
WHERE reason IS NULL
  AND club || '!' || CAST(year AS VARCHAR) NOT IN (SELECT team_year FROM serving)
GROUP BY club, year
