-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, deltas, both_sides, merged, featured, report
SELECT *
FROM report
WHERE club = (SELECT club FROM featured)
ORDER BY year
