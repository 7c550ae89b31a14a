SELECT country_year, rank, confederation, year
FROM (
  SELECT country_year, rank, confederation, year,
         row_number() OVER (PARTITION BY country_year ORDER BY rank, confederation) AS pick
  FROM rankings
  WHERE rank IS NOT NULL
)
WHERE pick = 1
