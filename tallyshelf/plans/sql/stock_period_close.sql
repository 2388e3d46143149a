-- uses: stock_ledger
WITH years AS (
    SELECT
        store_nbr, family,
        unnest(generate_series(year(min(sale_date)), (SELECT year(max(sale_date)) FROM stock_ledger)))::INT AS year
    FROM stock_ledger
    GROUP BY store_nbr, family
),
days AS (
    SELECT *, year(sale_date) = year AS in_year
    FROM years
    JOIN stock_ledger USING (store_nbr, family)
    WHERE year(sale_date) <= year
)
SELECT
    store_nbr, family, year,
    coalesce(arg_max(days.closing_stock, sale_date) FILTER (NOT in_year), arg_min(opening_stock, sale_date))
        AS opening_stock,
    sum(if(in_year, receipts, 0)) AS receipts,
    sum(if(in_year, fulfilled_units_sim, 0)) AS fulfilled_units,
    sum(if(in_year, unfulfilled_units_sim, 0)) AS unfulfilled_units,
    arg_max(closing_stock, sale_date) AS closing_stock,
    count(*) FILTER (in_year AND stockout_day_sim) AS stockout_days
FROM days
GROUP BY store_nbr, family, year
