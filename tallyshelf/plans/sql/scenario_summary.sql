-- uses: scenario_scores
WITH totals AS (
    SELECT
        scenario,
        sum(s.revenue_sim ORDER BY family) AS revenue_sim,
        sum(s.gross_margin_sim ORDER BY family) AS gross_margin_sim,
        sum(markdown_value_sim ORDER BY family) AS markdown_value_sim,
        sum(procurement_spend_sim ORDER BY family) AS procurement_spend_sim,
        sum(avg_inventory_value_sim ORDER BY family) AS avg_inventory_value_sim,
        sum(s.fulfilled_units_sim) AS fulfilled_units_sim,
        sum(s.demand_units_sim) AS demand_units_sim,
        100 * sum(s.gross_margin_sim) / nullif(sum(s.revenue_sim), 0) AS gross_margin_pct_sim,
        100 * sum(s.fulfilled_units_sim) / nullif(sum(s.demand_units_sim), 0) AS demand_fulfillment_rate_pct_sim,
        weighted_avg(simulated_oos_day_rate_pct, s.demand_units_sim) AS oos_day_rate_pct_sim,
        count(*) FILTER (s.price_change_pct <> 0 OR cost_factor <> 1) AS families_touched
    FROM scenario_scores s
    JOIN scenario_levers USING (scenario, family)
    GROUP BY scenario
)
SELECT
    *,
    100 * (revenue_sim / nullif(first(revenue_sim) OVER w, 0) - 1) AS revenue_change_vs_baseline_pct,
    100 * (gross_margin_sim / nullif(first(gross_margin_sim) OVER w, 0) - 1) AS gross_margin_change_vs_baseline_pct,
    100 * (markdown_value_sim / nullif(first(markdown_value_sim) OVER w, 0) - 1)
        AS markdown_value_change_vs_baseline_pct,
    100 * (procurement_spend_sim / nullif(first(procurement_spend_sim) OVER w, 0) - 1)
        AS procurement_spend_change_vs_baseline_pct,
    100 * (avg_inventory_value_sim / nullif(first(avg_inventory_value_sim) OVER w, 0) - 1)
        AS avg_inventory_value_change_vs_baseline_pct
FROM totals
WINDOW w AS (ORDER BY scenario)
