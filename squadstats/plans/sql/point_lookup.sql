-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, deltas, both_sides, merged, featured
SELECT team_year, club, year, num_players, wages_money, values_money, overall_ratings, potential_ratings, pace_ratings, shooting_ratings, passing_ratings, dribbling_ratings, defending_ratings, physical_ratings, num_european_players, num_asian_players, num_samerican_players, num_namerican_players, num_african_players, num_oceania_players, country_ratings, game_version FROM merged
WHERE club = (SELECT club FROM featured)
  AND year = (SELECT max(year) FROM merged WHERE club = (SELECT club FROM featured))
