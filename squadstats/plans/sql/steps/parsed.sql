SELECT msg_offset, value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
FROM player_messages
