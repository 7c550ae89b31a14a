-- steps: rankings
SELECT * FROM rankings
