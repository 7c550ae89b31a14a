SELECT club, team_year, year, num_players, sum_wages_thousands AS wages_money,
       sum_player_values_millions AS values_money, overall_ratings, potential_ratings, pace_ratings, shooting_ratings, passing_ratings, dribbling_ratings, defending_ratings, physical_ratings,
       num_european_players, num_asian_players, num_samerican_players, num_namerican_players, num_african_players, num_oceania_players, country_ratings, game_version
FROM totals
