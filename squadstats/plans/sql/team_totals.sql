-- steps: players, rankings, best, enriched, totals
SELECT * FROM totals
