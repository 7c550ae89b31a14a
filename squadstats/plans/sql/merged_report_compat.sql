-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, all_deltas=deltas, deltas=deltas_without_country, both_sides, merged, report
SELECT *
FROM report
