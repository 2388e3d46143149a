-- uses: stock_ledger
WITH flagged AS (
    SELECT
        *,
        sale_date = min(sale_date) OVER (PARTITION BY store_nbr, family) AS is_first,
        nullif(max(sale_date) OVER () - min(sale_date) OVER (), 0) AS span
    FROM stock_ledger
),
totals AS (
    SELECT
        family, store_nbr,
        sum(observed_units::DECIMAL(18, 3))::DOUBLE AS observed_units,
        sum(fulfilled_units_sim::DECIMAL(18, 3))::DOUBLE AS fulfilled_units,
        sum(unfulfilled_units_sim) AS unfulfilled_units,
        sum(receipts) AS receipts,
        sum(fulfilled_cogs_sim) AS fulfilled_cogs,
        sum(fulfilled_margin_sim) AS fulfilled_margin,
        sum(closing_stock) / count(DISTINCT sale_date) AS avg_inventory_units,
        sum(inventory_value_at_cost_sim) / count(DISTINCT sale_date) AS avg_inventory_value,
        sum(opening_stock) FILTER (is_first) AS opening_stock_start,
        avg(stockout_day_sim::INT) AS short,
        avg(zero_stock_day_sim::INT) AS bare,
        max(span) AS span
    FROM flagged
    GROUP BY GROUPING SETS (family, store_nbr)
)
SELECT
    * EXCLUDE (short, bare, span),
    100 * fulfilled_units / nullif(opening_stock_start + receipts, 0) AS sell_through_pct_sim,
    100 * fulfilled_units / nullif(observed_units, 0) AS simulated_demand_fulfillment_rate_pct,
    fulfilled_cogs / (span / 365.25) / nullif(avg_inventory_value, 0) AS stock_turnover_pa_sim,
    avg_inventory_units / nullif(fulfilled_units / (span / 7), 0) AS weeks_of_supply_sim,
    fulfilled_margin / (span / 365.25) / nullif(avg_inventory_value, 0) AS gmroi_pa_sim,
    100 * short AS simulated_oos_day_rate_pct,
    100 * bare AS zero_stock_day_rate_pct_sim
FROM totals
