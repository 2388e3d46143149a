-- uses: stock_ledger
SELECT
    store_nbr, family,
    max(sale_date) AS last_date,
    arg_max(closing_stock, sale_date) AS closing_stock,
    sum(unfulfilled_units_sim) AS unfulfilled_units,
    count(*) FILTER (stockout_day_sim) AS stockout_days,
    max(sale_date) FILTER (stockout_day_sim) AS last_stockout_date
FROM stock_ledger
GROUP BY store_nbr, family
