-- uses: complete_years
WITH sales AS (
    SELECT
        sale_date, units,
        if(sale_date <= (SELECT max(price_date) FROM oil_prices), oil_price, NULL) AS price,
        sum(units) OVER (PARTITION BY sale_date) AS day_units
    FROM daily_sales
    ASOF LEFT JOIN (FROM oil_prices WHERE oil_price IS NOT NULL) ON sale_date >= price_date
),
growth AS (
    SELECT this.year::VARCHAR AS period, 100 * (this.units / nullif(previous.units, 0) - 1) AS yoy_pct
    FROM complete_years this
    JOIN complete_years previous ON previous.year = this.year - 1
)
SELECT
    period,
    sum(units) AS total_units,
    count(DISTINCT sale_date) AS trading_days,
    avg(if(units = 0, 100, 0)) AS zero_rows_pct,
    avg(price) AS avg_oil_price,
    avg(day_units) AS row_weighted_daily_units,
    yoy_pct
FROM (SELECT *, unnest(['all', strftime(sale_date, '%Y'), strftime(sale_date, '%Y-%m')]) AS period FROM sales)
LEFT JOIN growth USING (period)
GROUP BY period, yoy_pct
