-- uses: pricing_kpis
SELECT
    family, price_change_pct,
    fulfilled_units_sim AS baseline_units_sim,
    revenue_sim AS baseline_revenue_sim,
    gross_margin_sim AS baseline_margin_sim,
    m AS margin_rate_sim,
    avg_net_price_sim, avg_unit_cost_sim,
    avg_net_price_sim * (1 + price_change_pct / 100) AS new_price_sim,
    if(round(m + price_change_pct / 100, 9) > 0, m / (m + price_change_pct / 100), NULL) AS break_even_volume_ratio_sim,
    100 * (break_even_volume_ratio_sim - 1) AS break_even_volume_change_pct_sim,
    if(round(m + price_change_pct / 100, 9) > 0, 'feasible', 'margin_cannot_be_restored') AS feasibility_flag,
    round((new_price_sim - avg_unit_cost_sim) / avg_net_price_sim, 9) <= 0 AS below_cost_flag
FROM (
    SELECT *, gross_margin_sim / revenue_sim AS m, unnest([-20, -15, -10, -5, -2, 2, 5, 10, 15, 20]) AS price_change_pct
    FROM pricing_kpis
    WHERE fulfilled_units_sim > 0 AND revenue_sim > 0
)
