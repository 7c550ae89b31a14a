-- steps: bodies, rows
SELECT page_id, CAST(NULL AS INTEGER) AS row_pos, url,
       CASE WHEN status <> 200 THEN 'status' WHEN html IS NULL THEN 'empty' ELSE 'no_table' END AS reason
FROM listing_pages
WHERE status <> 200 OR html IS NULL OR NOT regexp_matches(html, '(?i)<tbody[\s>/]')
UNION ALL
SELECT page_id, row_pos, url, 'short_row' AS reason
FROM rows
WHERE status = 200 AND n_cells < 15
