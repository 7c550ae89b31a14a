-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, deltas, both_sides, merged, report
SELECT *
FROM report
