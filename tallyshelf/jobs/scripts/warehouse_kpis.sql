-- The chain's KPIs for the whole history, for each year and for each month.
-- All follow from one row per day, so the sales are read once and hardly any rows are shuffled.
WITH days AS (
    SELECT
        sale_date,
        year(sale_date) AS sales_year,
        month(sale_date) AS sales_month,
        sum(units) AS units,
        count(*) AS sales_rows,
        count_if(units = 0) AS zero_rows,
        sum(oil_price) AS oil_total,
        count(oil_price) AS oil_rows
    FROM warehouse_sales
    GROUP BY sale_date
),
periods AS (
    SELECT
        sales_year,
        sales_month,
        sum(units) AS total_units,
        count(*) AS trading_days,
        100 * sum(zero_rows) / sum(sales_rows) AS zero_rows_pct,
        try_divide(sum(oil_total), sum(oil_rows)) AS avg_oil_price,
        sum(units * sales_rows) / sum(sales_rows) AS row_weighted_daily_units,
        min(sale_date) AS first_date,
        max(sale_date) AS last_date
    FROM days
    GROUP BY ROLLUP (sales_year, sales_month)
),
compared AS (
    SELECT
        *,
        sum(total_units) OVER (
            PARTITION BY sales_month ORDER BY sales_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
        ) AS units_before,
        year(date_sub(min(first_date) OVER (PARTITION BY sales_month), 1)) + 1 AS first_complete_year,
        year(date_add(max(last_date) OVER (PARTITION BY sales_month), 1)) - 1 AS last_complete_year
    FROM periods
)
SELECT
    CASE
        WHEN sales_year IS NULL THEN 'all'
        WHEN sales_month IS NULL THEN format_string('%04d', sales_year)
        ELSE format_string('%04d-%02d', sales_year, sales_month)
    END AS period,
    total_units,
    trading_days,
    zero_rows_pct,
    avg_oil_price,
    row_weighted_daily_units,
    CASE
        WHEN sales_month IS NULL AND sales_year BETWEEN first_complete_year + 1 AND last_complete_year
            THEN 100 * (try_divide(total_units, units_before) - 1)
    END AS yoy_pct
FROM compared
