-- steps: manifest
SELECT roster_id, page_offset, label, CASE WHEN label = 'GAME 09' THEN 2010 ELSE year END AS year, url FROM manifest
