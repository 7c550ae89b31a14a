-- steps: rankings
SELECT country_year, min(nationality) AS nationality, min(year) AS year,
       list_sort(list(DISTINCT confederation)) AS confederations, min(rank) AS rank
FROM rankings
WHERE rank IS NOT NULL
GROUP BY country_year
HAVING count(DISTINCT confederation) >= 2
