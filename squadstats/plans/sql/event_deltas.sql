-- steps: parsed, fields, decoded, deltas
SELECT * FROM deltas
