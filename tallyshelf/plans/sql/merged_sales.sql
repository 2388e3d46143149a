WITH holidays AS (
    SELECT DISTINCT ON (event_date) event_date, holiday_type, description
    FROM holiday_events
    WHERE locale = 'National' AND NOT transferred
    ORDER BY event_date, description NULLS LAST, holiday_type NULLS LAST
),
quotes AS (SELECT * FROM oil_prices WHERE oil_price IS NOT NULL)
SELECT
    s.*, city, province, store_type, store_cluster,
    coalesce(q.oil_price, (SELECT arg_min(oil_price, price_date) FROM quotes)) AS oil_price,
    transaction_count,
    holiday_type,
    description AS holiday_description,
    event_date IS NOT NULL AS is_holiday
FROM daily_sales s
LEFT JOIN store_master USING (store_nbr)
LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (sale_date, store_nbr)
LEFT JOIN holidays ON event_date = s.sale_date
ASOF LEFT JOIN quotes q ON s.sale_date >= q.price_date
