-- steps: manifest
SELECT * FROM manifest
