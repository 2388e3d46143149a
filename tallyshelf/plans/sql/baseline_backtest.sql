-- uses: window_scores
SELECT *, if(rmsle < 0.47, 'green', if(rmsle > 0.52, 'red', 'amber')) AS status
FROM window_scores
WHERE window_start >= (SELECT min(sale_date) + 28 FROM daily_sales)
