-- steps: rankings, best=best_in_each_confederation
SELECT * FROM best
