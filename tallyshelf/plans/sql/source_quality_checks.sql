WITH national AS (SELECT * FROM holiday_events WHERE locale = 'National' AND NOT transferred),
counts(check_name, violations) AS (
    SELECT 'duplicate_id', count(*) - count(DISTINCT id) FROM daily_sales
    UNION ALL
    SELECT 'unknown_store', count(*) FROM daily_sales ANTI JOIN store_master USING (store_nbr)
    UNION ALL
    SELECT 'unpriced_family', count(*) FROM daily_sales ANTI JOIN product_families USING (family)
    UNION ALL
    SELECT 'negative_units', count(*) FROM daily_sales WHERE units < 0
    UNION ALL
    SELECT 'missing_date', max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date) FROM daily_sales
    UNION ALL
    SELECT 'missing_transactions', count(DISTINCT (sale_date, store_nbr))
    FROM daily_sales
    ANTI JOIN (FROM store_transactions WHERE transaction_count IS NOT NULL) USING (sale_date, store_nbr)
    UNION ALL
    SELECT 'repeated_transactions', count(*) - count(DISTINCT (sale_date, store_nbr)) FROM store_transactions
    UNION ALL
    SELECT 'missing_oil', count(DISTINCT sale_date)
    FROM daily_sales
    ANTI JOIN oil_prices ON price_date = sale_date AND oil_price IS NOT NULL
    UNION ALL
    SELECT 'holiday_fan_out', count(*) - (SELECT count(*) FROM daily_sales)
    FROM daily_sales
    LEFT JOIN national ON event_date = sale_date
)
SELECT check_name, coalesce(violations, 0)::BIGINT AS violations, coalesce(violations, 0) = 0 AS passed FROM counts
