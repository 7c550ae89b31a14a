-- steps: manifest, fetches, per_url
SELECT m.roster_id, m.page_offset, m.url, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM manifest m
LEFT JOIN per_url p ON m.url = p.url
WHERE NOT coalesce(p.any_usable, false)
