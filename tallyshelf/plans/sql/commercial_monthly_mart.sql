-- uses: stock_ledger
WITH months AS (
    SELECT
        date_trunc('month', sale_date)::DATE AS month_start, store_nbr, family,
        count(*)::INT AS days,
        sum(observed_units) AS observed_units,
        sum(l.fulfilled_units_sim) AS fulfilled_units_sim,
        sum(unfulfilled_units_sim) AS unfulfilled_units_sim,
        sum(fulfilled_revenue_sim) AS revenue_sim,
        sum(l.fulfilled_units_sim * list_price_sim) AS list_revenue_sim,
        sum(l.fulfilled_units_sim * list_price_sim - fulfilled_revenue_sim) AS markdown_value_sim,
        sum(fulfilled_cogs_sim) AS cogs_sim,
        sum(fulfilled_margin_sim) AS gross_margin_sim,
        avg(closing_stock) AS avg_inventory_units_sim,
        avg(inventory_value_at_cost_sim) AS avg_inventory_value_sim,
        sum(stockout_day_sim::INT)::INT AS stockout_days_sim,
        sum((onpromotion > 0)::INT)::INT AS promo_days
    FROM stock_ledger l
    JOIN priced_sales USING (sale_date, store_nbr, family)
    GROUP BY 1, 2, 3
)
SELECT
    month_start, store_nbr, family, days,
    if(abs(COLUMNS('units|revenue|value|cogs|margin')) <= 1e-6, 0, COLUMNS('units|revenue|value|cogs|margin')),
    stockout_days_sim, promo_days
FROM months
