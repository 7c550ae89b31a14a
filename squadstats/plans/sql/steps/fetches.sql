SELECT page_id, url, fetched_at, status,
       coalesce(status = 200 AND html IS NOT NULL AND regexp_matches(html, '(?i)<tbody[\s>/]'), false) AS usable
FROM listing_pages
