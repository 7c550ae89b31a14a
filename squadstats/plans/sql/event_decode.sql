-- steps: parsed, fields, decoded
SELECT msg_offset, club, year, european, african, namerican, samerican, asian, oceania, potential, overall, pace, defending, shooting, passing, dribbling, physical, wages, country FROM decoded WHERE reason IS NULL
