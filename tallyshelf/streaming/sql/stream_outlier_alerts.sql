-- uses: sales_feed_validation, outlier_thresholds
SELECT feed_id, received_at, sale_date, store_nbr, family, units, threshold
FROM sales_feed_validation
JOIN outlier_thresholds USING (family)
WHERE units > threshold
