SELECT club FROM players GROUP BY club ORDER BY count(*) DESC, club LIMIT 1
