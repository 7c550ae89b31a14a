SELECT DISTINCT r.country_year, m.rank, r.confederation, r.year
FROM rankings r
JOIN (SELECT country_year, min(rank) AS rank FROM rankings WHERE rank IS NOT NULL GROUP BY country_year) m
  ON r.country_year = m.country_year
WHERE r.rank IS NOT NULL
