-- steps: rankings, best
SELECT * FROM best
