-- steps: players, rankings, best, enriched, totals, merged=serving, report
SELECT *
FROM report
