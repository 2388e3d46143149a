-- uses: stock_ledger
WITH totals AS (
    SELECT
        family, store_nbr,
        sum(l.observed_units::DECIMAL(18, 3))::DOUBLE AS observed_units,
        sum(l.fulfilled_units_sim::DECIMAL(18, 3))::DOUBLE AS fulfilled_units_sim,
        sum(l.observed_units * net_price_sim) AS demand_revenue_sim,
        sum(l.fulfilled_units_sim * net_price_sim) AS revenue_sim,
        sum(unfulfilled_units_sim * net_price_sim) AS unfulfilled_revenue_sim,
        sum(l.fulfilled_units_sim * list_price_sim) AS list_revenue_sim,
        sum(l.fulfilled_units_sim * (list_price_sim - net_price_sim)) AS markdown_value_sim,
        sum(l.fulfilled_units_sim * unit_cost_sim) AS cogs_sim,
        sum(l.fulfilled_units_sim * (net_price_sim - unit_cost_sim)) AS gross_margin_sim,
        avg(inventory_value_at_cost_sim) AS avg_inventory_value_sim
    FROM stock_ledger l
    JOIN priced_sales USING (sale_date, store_nbr, family)
    GROUP BY GROUPING SETS (family, store_nbr)
)
SELECT
    *,
    100 * gross_margin_sim / nullif(revenue_sim, 0) AS gross_margin_pct_sim,
    100 * markdown_value_sim / nullif(list_revenue_sim, 0) AS markdown_pct_sim,
    100 * revenue_sim / nullif(list_revenue_sim, 0) AS price_realisation_pct_sim,
    100 * unfulfilled_revenue_sim / nullif(demand_revenue_sim, 0) AS revenue_shortfall_pct_sim,
    list_revenue_sim / nullif(fulfilled_units_sim, 0) AS avg_list_price_sim,
    revenue_sim / nullif(fulfilled_units_sim, 0) AS avg_net_price_sim,
    cogs_sim / nullif(fulfilled_units_sim, 0) AS avg_unit_cost_sim
FROM totals
