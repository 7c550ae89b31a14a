SELECT url, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(status, (fetched_at, page_id)) AS last_status,
       bool_or(usable) AS any_usable
FROM fetches
GROUP BY url
