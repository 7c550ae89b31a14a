-- steps: players, rankings, best, enriched, totals, serving, submissions, player_messages=submitted_messages, parsed, fields, decoded, deltas, both_sides, merged, report
SELECT *
FROM report
