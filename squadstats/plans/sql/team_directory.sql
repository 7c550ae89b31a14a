-- steps: players
SELECT DISTINCT club AS unique_team, club AS team FROM players
