WITH totals AS (
    SELECT store_nbr, sum(units::DECIMAL(18, 3)) AS total, count(*) AS sales_rows FROM daily_sales GROUP BY store_nbr
)
SELECT
    store_nbr, city, province, store_type, store_cluster,
    total::DOUBLE AS total_units,
    total / (SELECT count(DISTINCT sale_date) FROM daily_sales) AS avg_daily_units,
    total / sales_rows AS avg_units_per_row,
    rank() OVER (ORDER BY total DESC) AS sales_rank,
    sales_rank + (count(*) OVER (PARTITION BY total) - 1) // 2 AS mid_rank
FROM totals
LEFT JOIN store_master USING (store_nbr)
