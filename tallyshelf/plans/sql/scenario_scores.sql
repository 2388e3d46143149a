-- uses: scenario_levers
SELECT
    scenario, family, price_change_pct,
    observed_units * v AS demand_units_sim,
    demand_units_sim * (1 - s) AS fulfilled_units_sim,
    net_price * (1 + price_change_pct / 100) AS net_price_sim,
    unit_cost * cost_factor AS unit_cost_sim,
    fulfilled_units_sim * net_price_sim AS revenue_sim,
    fulfilled_units_sim * unit_cost_sim AS cogs_sim,
    revenue_sim - cogs_sim AS gross_margin_sim,
    fulfilled_units_sim * (list_price - net_price_sim) AS markdown_value_sim,
    po_value * v * cost_factor AS procurement_spend_sim,
    avg_inventory_value * v AS avg_inventory_value_sim,
    100 * (1 - s) AS demand_fulfillment_rate_pct_sim,
    oos_day_rate_pct * shortfall_factor AS simulated_oos_day_rate_pct
FROM (
    SELECT *, pow(1 + price_change_pct / 100, -1.5) AS v, shortfall_rate * shortfall_factor AS s
    FROM scenario_levers
    JOIN scenario_baseline USING (family)
)
