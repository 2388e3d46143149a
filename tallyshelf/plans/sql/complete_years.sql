SELECT year, (SELECT sum(units) FROM daily_sales WHERE year(sale_date) = year) AS units
FROM (
    SELECT
        unnest(generate_series(year(min(sale_date)), year(max(sale_date)))) AS year,
        min(sale_date) AS first_date,
        max(sale_date) AS last_date
    FROM daily_sales
)
WHERE make_date(year, 1, 1) >= first_date AND make_date(year, 12, 31) <= last_date
