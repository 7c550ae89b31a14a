-- steps: players, rankings, best, enriched, totals, serving
SELECT team_year AS key, 'stats:year' AS "column", CAST(year AS VARCHAR) AS value FROM serving WHERE year IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_players' AS "column", CAST(num_players AS VARCHAR) AS value FROM serving WHERE num_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:wages_money' AS "column", CAST(wages_money AS VARCHAR) AS value FROM serving WHERE wages_money IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:values_money' AS "column", CAST(values_money AS VARCHAR) AS value FROM serving WHERE values_money IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:overall_ratings' AS "column", CAST(overall_ratings AS VARCHAR) AS value FROM serving WHERE overall_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:potential_ratings' AS "column", CAST(potential_ratings AS VARCHAR) AS value FROM serving WHERE potential_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:pace_ratings' AS "column", CAST(pace_ratings AS VARCHAR) AS value FROM serving WHERE pace_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:shooting_ratings' AS "column", CAST(shooting_ratings AS VARCHAR) AS value FROM serving WHERE shooting_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:passing_ratings' AS "column", CAST(passing_ratings AS VARCHAR) AS value FROM serving WHERE passing_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:dribbling_ratings' AS "column", CAST(dribbling_ratings AS VARCHAR) AS value FROM serving WHERE dribbling_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:defending_ratings' AS "column", CAST(defending_ratings AS VARCHAR) AS value FROM serving WHERE defending_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:physical_ratings' AS "column", CAST(physical_ratings AS VARCHAR) AS value FROM serving WHERE physical_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_european_players' AS "column", CAST(num_european_players AS VARCHAR) AS value FROM serving WHERE num_european_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_asian_players' AS "column", CAST(num_asian_players AS VARCHAR) AS value FROM serving WHERE num_asian_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_samerican_players' AS "column", CAST(num_samerican_players AS VARCHAR) AS value FROM serving WHERE num_samerican_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_namerican_players' AS "column", CAST(num_namerican_players AS VARCHAR) AS value FROM serving WHERE num_namerican_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_african_players' AS "column", CAST(num_african_players AS VARCHAR) AS value FROM serving WHERE num_african_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:num_oceania_players' AS "column", CAST(num_oceania_players AS VARCHAR) AS value FROM serving WHERE num_oceania_players IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:country_ratings' AS "column", CAST(country_ratings AS VARCHAR) AS value FROM serving WHERE country_ratings IS NOT NULL
UNION ALL
SELECT team_year AS key, 'stats:game_version' AS "column", CAST(game_version AS VARCHAR) AS value FROM serving WHERE game_version IS NOT NULL
