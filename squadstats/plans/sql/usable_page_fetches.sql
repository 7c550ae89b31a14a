-- steps: fetches
SELECT url, page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       regexp_extract(url, '[?&]r=([^&#]*)', 1) AS roster_id,
       CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS INTEGER) AS page_offset
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS pick
  FROM fetches
  WHERE usable
)
WHERE pick = 1
