SELECT 'scraped_players' AS source,
       CASE WHEN club IS NULL THEN 'missing_club' WHEN club = '' THEN 'empty_club' ELSE 'placeholder_club' END AS reason
FROM scraped_players
WHERE club IS NULL OR club IN ('', '111648', '113974', '114912')
UNION ALL
SELECT 'player_messages', reason FROM decoded WHERE reason IS NOT NULL
UNION ALL
SELECT 'listing_pages', CASE WHEN status <> 200 THEN 'status' WHEN html IS NULL THEN 'empty' ELSE 'no_table' END
FROM listing_pages
WHERE status <> 200 OR html IS NULL OR NOT regexp_matches(html, '(?i)<tbody[\s>/]')
UNION ALL
SELECT 'listing_pages', 'short_row' FROM rows WHERE status = 200 AND n_cells < 15
