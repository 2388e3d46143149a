-- uses: outlier_thresholds
SELECT id, sale_date, store_nbr, family, units, threshold
FROM daily_sales
JOIN outlier_thresholds USING (family)
WHERE units > threshold
