-- steps: players, rankings, best, enriched
SELECT * FROM enriched
