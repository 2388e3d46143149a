SELECT
    sale_date,
    year(sale_date)::INT AS year,
    month(sale_date)::INT AS month,
    day(sale_date)::INT AS day,
    isodow(sale_date)::INT - 1 AS day_of_week,
    dayofyear(sale_date)::INT AS day_of_year,
    weekofyear(sale_date)::INT AS week_of_year,
    quarter(sale_date)::INT AS quarter,
    isodow(sale_date) >= 6 AS is_weekend,
    day(sale_date) = 1 AS is_month_start,
    day(sale_date + 1) = 1 AS is_month_end,
    day(sale_date) = 15 OR day(sale_date + 1) = 1 AS is_payday
FROM (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT sale_date FROM daily_sales UNION SELECT sale_date FROM forecast_horizon)
)
