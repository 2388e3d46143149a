-- uses: store_openings
SELECT
    store_nbr, city, province, store_type, store_cluster,
    m.store_nbr IS NOT NULL AS in_master,
    store_first_active_date
FROM (SELECT store_nbr FROM daily_sales UNION SELECT store_nbr FROM forecast_horizon)
LEFT JOIN store_master m USING (store_nbr)
LEFT JOIN store_openings USING (store_nbr)
