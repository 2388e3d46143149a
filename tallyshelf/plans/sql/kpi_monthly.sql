-- uses: merged_sales
WITH months AS (
    SELECT
        month_start,
        coalesce(sum(units), 0) AS total_units,
        avg(oil_price) AS avg_oil_price,
        count(*) FILTER (is_holiday) AS holiday_rows,
        count(DISTINCT sale_date) FILTER (is_holiday) AS holiday_days
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
        FROM daily_sales
    ) AS calendar(month_start)
    LEFT JOIN merged_sales ON date_trunc('month', sale_date) = month_start
    GROUP BY month_start
)
SELECT this.*, 100 * (this.total_units / nullif(previous.total_units, 0) - 1) AS yoy_growth_pct
FROM months this
LEFT JOIN months previous ON previous.month_start = this.month_start - INTERVAL 1 YEAR
