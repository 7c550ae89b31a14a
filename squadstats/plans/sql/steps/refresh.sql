SELECT (min(msg_offset) + max(msg_offset)) // 2 AS applied_through FROM player_messages
