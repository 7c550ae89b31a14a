-- steps: parsed, fields, decoded
SELECT msg_offset, 'Updated speed layer for flight from ' || team_year_text AS line FROM decoded WHERE reason IS NULL
