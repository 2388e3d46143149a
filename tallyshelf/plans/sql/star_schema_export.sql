-- uses: calendar_dimension, store_dimension, family_group_dimension
SELECT *, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'fact_sales_actual', count(*), min(sale_date), max(sale_date), sum(units) FROM daily_sales
    UNION ALL SELECT 'fact_sales_forecast', count(*), min(sale_date), max(sale_date), NULL FROM forecast_horizon
    UNION ALL SELECT 'dim_date', count(*), min(calendar_date), max(calendar_date), NULL FROM calendar_dimension
    UNION ALL SELECT 'dim_store', count(*), NULL, NULL, NULL FROM store_dimension
    UNION ALL SELECT 'dim_family', count(*), NULL, NULL, NULL FROM family_group_dimension
) AS stored(table_name, row_count, first_date, last_date, total_units)
