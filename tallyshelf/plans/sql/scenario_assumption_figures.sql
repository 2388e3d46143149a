-- uses: scenario_levers
-- The assumption report without its descriptions.
WITH scored AS (
    SELECT
        *,
        pow(1 + price_change_pct / 100, elasticity_assumption) AS volume,
        observed_units * volume * (1 - shortfall_rate * shortfall_factor) AS fulfilled,
        net_price * (1 + price_change_pct / 100) AS price
    FROM scenario_levers JOIN scenario_baseline USING (family),
        unnest([-1.0, -1.5, -2.0]::DOUBLE[]) AS assumptions(elasticity_assumption)
),
totals AS (
    SELECT
        scenario, elasticity_assumption,
        sum(fulfilled * price) AS revenue_sim,
        sum(fulfilled * (price - unit_cost * cost_factor)) AS gross_margin_sim,
        sum(fulfilled * (list_price - price)) AS markdown_value_sim,
        sum(po_value * volume * cost_factor) AS procurement_spend_sim,
        sum(avg_inventory_value * volume) AS avg_inventory_value_sim
    FROM scored
    GROUP BY ALL
),
changes AS (
    SELECT
        *,
        100 * (revenue_sim / nullif(first(revenue_sim) OVER w, 0) - 1) AS revenue_change_vs_baseline_pct,
        100 * (gross_margin_sim / nullif(first(gross_margin_sim) OVER w, 0) - 1) AS gross_margin_change_vs_baseline_pct,
        coalesce(gross_margin_change_vs_baseline_pct > 0.000000001, false) AS raises_margin
    FROM totals
    WINDOW w AS (PARTITION BY elasticity_assumption ORDER BY scenario)
)
SELECT *, count(DISTINCT raises_margin) OVER (PARTITION BY scenario) > 1 AS depends_on_assumption FROM changes
