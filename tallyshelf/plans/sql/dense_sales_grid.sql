WITH cells AS (
    SELECT unnest((SELECT list(DISTINCT sale_date) FROM daily_sales)) AS sale_date, store_nbr, family
    FROM (SELECT DISTINCT store_nbr, family FROM daily_sales)
)
SELECT cells.*, coalesce(units, 0) AS units, coalesce(onpromotion, 0) AS onpromotion, id IS NULL AS is_filled
FROM cells
LEFT JOIN daily_sales USING (sale_date, store_nbr, family)
