-- steps: submissions, player_messages=submitted_messages, parsed, fields, decoded
SELECT CAST(p.submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, d.reason, CAST(count(*) AS BIGINT) AS num_submissions
FROM decoded d
JOIN player_messages p ON d.msg_offset = p.msg_offset
WHERE d.reason IS NOT NULL
GROUP BY 1, 2
