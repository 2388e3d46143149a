-- uses: window_scores
SELECT model, scored_rows, rmsle, row_number() OVER (ORDER BY rmsle, model) = 1 AS is_best
FROM window_scores
WHERE window_start = (SELECT max(sale_date) - 15 FROM daily_sales)
