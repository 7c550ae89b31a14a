SELECT club, year, num_players, wages_money, overall_ratings, potential_ratings, pace_ratings, shooting_ratings, passing_ratings, dribbling_ratings, defending_ratings, physical_ratings, num_european_players, num_asian_players, num_samerican_players, num_namerican_players, num_african_players, num_oceania_players, country_ratings, values_money, game_version FROM serving
UNION ALL BY NAME
SELECT club, year, num_players, wages_money, overall_ratings, potential_ratings, pace_ratings, shooting_ratings, passing_ratings, dribbling_ratings, defending_ratings, physical_ratings, num_european_players, num_asian_players, num_samerican_players, num_namerican_players, num_african_players, num_oceania_players, country_ratings FROM deltas
