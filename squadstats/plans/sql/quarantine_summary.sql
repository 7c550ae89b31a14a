-- steps: parsed, fields, decoded, bodies, rows, rejected
SELECT source, reason, CAST(count(*) AS BIGINT) AS num_rows
FROM rejected
GROUP BY source, reason
