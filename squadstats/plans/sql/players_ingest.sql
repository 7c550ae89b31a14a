-- steps: players
SELECT * FROM players
