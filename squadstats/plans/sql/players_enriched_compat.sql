-- steps: players, rankings, best=best_in_each_confederation, enriched
SELECT * FROM enriched
