-- steps: players, rankings, best, enriched, totals, serving, parsed, fields, decoded, deltas, both_sides, merged, featured, report
SELECT year, game_version, num_players, overall_ratings, potential_ratings, pace_ratings, shooting_ratings, passing_ratings, dribbling_ratings, defending_ratings, physical_ratings, country_ratings, coalesce(CAST(wages_money AS VARCHAR), ' - ') AS wages_money, european_players, asian_players, namerican_players, samerican_players, african_players, oceania_players
FROM report
WHERE club = (SELECT club FROM featured)
ORDER BY year
