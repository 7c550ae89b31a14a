-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, deltas, both_sides, merged, report
SELECT
  club,
  year,
  lag(year) OVER w AS previous_year,
  num_players - lag(num_players) OVER w AS num_players_change,
  overall_ratings - lag(overall_ratings) OVER w AS overall_ratings_change,
  potential_ratings - lag(potential_ratings) OVER w AS potential_ratings_change,
  pace_ratings - lag(pace_ratings) OVER w AS pace_ratings_change,
  shooting_ratings - lag(shooting_ratings) OVER w AS shooting_ratings_change,
  passing_ratings - lag(passing_ratings) OVER w AS passing_ratings_change,
  dribbling_ratings - lag(dribbling_ratings) OVER w AS dribbling_ratings_change,
  defending_ratings - lag(defending_ratings) OVER w AS defending_ratings_change,
  physical_ratings - lag(physical_ratings) OVER w AS physical_ratings_change,
  country_ratings - lag(country_ratings) OVER w AS country_ratings_change,
  wages_money - lag(wages_money) OVER w AS wages_money_change,
  values_money - lag(values_money) OVER w AS values_money_change
FROM report
WINDOW w AS (PARTITION BY club ORDER BY year)
