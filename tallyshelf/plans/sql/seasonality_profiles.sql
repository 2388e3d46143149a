SELECT profile, period::INT AS period, count(*) AS row_count, sum(units) AS total_units, avg(units) AS avg_units
FROM (
    SELECT
        unnest(['year', 'month', 'day_of_week']) AS profile,
        unnest([year(sale_date), month(sale_date), isodow(sale_date) - 1]) AS period,
        units
    FROM daily_sales
)
GROUP BY ALL
