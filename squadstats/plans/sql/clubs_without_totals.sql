-- steps: players, rankings, best, enriched, totals
SELECT DISTINCT club FROM players WHERE club NOT IN (SELECT club FROM totals)
