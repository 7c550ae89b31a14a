-- steps: parsed, fields, decoded
SELECT msg_offset, value, reason FROM decoded WHERE reason IS NOT NULL
