SELECT msg_offset, club, year, CAST(1 AS BIGINT) AS num_players, wages AS wages_money,
       overall AS overall_ratings, potential AS potential_ratings, pace AS pace_ratings, shooting AS shooting_ratings, passing AS passing_ratings, dribbling AS dribbling_ratings, defending AS defending_ratings, physical AS physical_ratings,
       CAST(european AS BIGINT) AS num_european_players, CAST(asian AS BIGINT) AS num_asian_players, CAST(samerican AS BIGINT) AS num_samerican_players, CAST(namerican AS BIGINT) AS num_namerican_players, CAST(african AS BIGINT) AS num_african_players, CAST(oceania AS BIGINT) AS num_oceania_players,
       country AS country_ratings
FROM decoded
WHERE reason IS NULL
