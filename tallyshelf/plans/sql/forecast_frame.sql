-- uses: day_features, store_openings, oil_daily_fill
WITH holidays AS (
    SELECT DISTINCT ON (event_date) event_date, holiday_type, description
    FROM holiday_events
    WHERE locale = 'National' AND NOT transferred
    ORDER BY event_date, description NULLS LAST, holiday_type NULLS LAST
)
SELECT
    h.*, city, province, store_type, store_cluster, oil_price, holiday_type,
    description AS holiday_description,
    event_date IS NOT NULL AS is_holiday,
    day_features.* EXCLUDE sale_date,
    store_first_active_date,
    if(sale_date < store_first_active_date, 0, sale_date - store_first_active_date)::INT AS days_since_store_open
FROM forecast_horizon h
JOIN day_features USING (sale_date)
JOIN oil_daily_fill ON calendar_date = sale_date
LEFT JOIN store_master USING (store_nbr)
LEFT JOIN store_openings USING (store_nbr)
LEFT JOIN holidays ON event_date = sale_date
