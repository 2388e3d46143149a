WITH described(y, g, c, t, d, sale_date, units) AS (
    SELECT
        strftime(sale_date, '%Y'), coalesce(family_group, 'Other'), coalesce(city, '(unknown)'),
        coalesce(store_type, '(unknown)'), dayname(sale_date), sale_date, units
    FROM daily_sales
    LEFT JOIN store_master USING (store_nbr)
    LEFT JOIN product_families USING (family)
)
SELECT
    coalesce(y, '(all)') AS sales_year,
    coalesce(g, '(all)') AS family_group,
    coalesce(c, '(all)') AS city,
    coalesce(t, '(all)') AS store_type,
    coalesce(d, '(all)') AS day_name,
    count(*) AS row_count,
    sum(units::DECIMAL(18, 3))::DOUBLE AS total_units,
    avg(units) AS avg_units,
    count(DISTINCT sale_date) AS trading_days,
    total_units / trading_days AS avg_daily_units
FROM described
GROUP BY CUBE (y, g, c, t, d)
HAVING count(*) > 0
