-- steps: players, rankings, best=best_in_each_confederation, enriched, labelled=totals, totals=totals_with_decimal_label, merged=serving, report
SELECT *
FROM report
