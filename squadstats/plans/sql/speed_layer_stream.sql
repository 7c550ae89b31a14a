-- steps: parsed, fields, decoded, deltas
SELECT club || '!' || CAST(year AS VARCHAR) AS team_year, club, year, CAST(sum(num_players) AS BIGINT) AS num_players, CAST(sum(wages_money) AS BIGINT) AS wages_money, CAST(sum(overall_ratings) AS BIGINT) AS overall_ratings, CAST(sum(potential_ratings) AS BIGINT) AS potential_ratings, CAST(sum(pace_ratings) AS BIGINT) AS pace_ratings, CAST(sum(shooting_ratings) AS BIGINT) AS shooting_ratings, CAST(sum(passing_ratings) AS BIGINT) AS passing_ratings, CAST(sum(dribbling_ratings) AS BIGINT) AS dribbling_ratings, CAST(sum(defending_ratings) AS BIGINT) AS defending_ratings, CAST(sum(physical_ratings) AS BIGINT) AS physical_ratings, CAST(sum(num_european_players) AS BIGINT) AS num_european_players, CAST(sum(num_asian_players) AS BIGINT) AS num_asian_players, CAST(sum(num_samerican_players) AS BIGINT) AS num_samerican_players, CAST(sum(num_namerican_players) AS BIGINT) AS num_namerican_players, CAST(sum(num_african_players) AS BIGINT) AS num_african_players, CAST(sum(num_oceania_players) AS BIGINT) AS num_oceania_players, CAST(sum(country_ratings) AS BIGINT) AS country_ratings
FROM deltas
GROUP BY club, year
