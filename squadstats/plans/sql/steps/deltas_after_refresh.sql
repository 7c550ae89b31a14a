SELECT *
FROM all_deltas
WHERE msg_offset > (SELECT applied_through FROM refresh)
