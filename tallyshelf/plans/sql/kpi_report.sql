-- uses: cleaned_sales, complete_years, sales_insights
WITH baskets AS (
    SELECT sum(units) / transaction_count AS size
    FROM cleaned_sales
    WHERE transaction_count > 0
    GROUP BY sale_date, store_nbr, transaction_count
)
SELECT 'total_units' AS kpi, sum(units) AS kpi_value FROM cleaned_sales
UNION ALL SELECT 'avg_daily_units', sum(units) / count(DISTINCT sale_date) FROM cleaned_sales
UNION ALL SELECT 'units_per_transaction', avg(size) FROM baskets
UNION ALL SELECT 'zero_rows_pct', avg(if(units = 0, 100, 0)) FROM cleaned_sales
UNION ALL SELECT 'missing_transactions_pct', avg(if(transactions_missing, 100, 0)) FROM cleaned_sales
UNION ALL SELECT 'weekend_uplift_pct', weekend_uplift_pct FROM sales_insights
UNION ALL SELECT 'holiday_uplift_pct', holiday_uplift_pct FROM sales_insights
UNION ALL SELECT 'payday_uplift_pct', payday_uplift_pct FROM sales_insights
UNION ALL SELECT 'oil_sales_correlation', oil_sales_correlation FROM sales_insights
UNION ALL
SELECT 'yoy_growth_pct_' || this.year, 100 * (this.units / nullif(previous.units, 0) - 1)
FROM complete_years this
JOIN complete_years previous ON previous.year = this.year - 1
