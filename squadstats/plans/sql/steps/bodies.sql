SELECT page_id, url, status,
       regexp_extract(html, '(?is)<tbody(?:[\s/][^>]*)?>(.*?)(?:</tbody\s*>|$)', 1) AS body
FROM listing_pages
WHERE html IS NOT NULL AND regexp_matches(html, '(?i)<tbody[\s>/]')
