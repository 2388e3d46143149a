-- uses: merged_sales, day_features, store_openings, outlier_thresholds
SELECT
    m.* REPLACE (coalesce(transaction_count, 0) AS transaction_count),
    m.transaction_count IS NULL AS transactions_missing,
    day_features.* EXCLUDE sale_date,
    store_first_active_date,
    if(sale_date < store_first_active_date, 0, sale_date - store_first_active_date)::INT AS days_since_store_open,
    units > threshold AS sales_outlier_flag
FROM merged_sales m
JOIN day_features USING (sale_date)
JOIN outlier_thresholds USING (family)
LEFT JOIN store_openings USING (store_nbr)
