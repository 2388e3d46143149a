-- uses: store_openings
WITH stores AS (
    SELECT
        store_nbr, store_type,
        store_first_active_date AS first_active_date,
        count(DISTINCT sale_date) AS active_days,
        sum(units) AS total_units,
        total_units / active_days AS units_per_day
    FROM daily_sales
    JOIN store_openings USING (store_nbr)
    LEFT JOIN store_master USING (store_nbr)
    WHERE sale_date >= store_first_active_date
    GROUP BY 1, 2, 3
)
SELECT
    *,
    count(store_type) OVER peers AS peer_stores,
    if(peer_stores > 0, sum(total_units) OVER peers / sum(active_days) OVER peers, NULL) AS peer_units_per_day,
    100 * (units_per_day / nullif(peer_units_per_day, 0) - 1) AS vs_peers_pct
FROM stores
WINDOW peers AS (PARTITION BY store_type ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
