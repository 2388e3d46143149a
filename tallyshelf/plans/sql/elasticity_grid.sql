-- uses: break_even_grid
SELECT
    family, price_change_pct,
    e AS elasticity_assumption,
    new_price_sim,
    pow(1 + price_change_pct / 100, e) AS volume_ratio_sim,
    baseline_units_sim * volume_ratio_sim AS new_units_sim,
    new_units_sim * new_price_sim AS new_revenue_sim,
    new_units_sim * avg_unit_cost_sim AS new_cogs_sim,
    new_revenue_sim - new_cogs_sim AS new_margin_sim,
    if(e = -1, 0, 100 * (new_revenue_sim / baseline_revenue_sim - 1)) AS revenue_change_vs_baseline_pct,
    100 * (new_margin_sim / nullif(baseline_margin_sim, 0) - 1) AS margin_change_vs_baseline_pct,
    below_cost_flag,
    (revenue_change_vs_baseline_pct < 0 AND margin_change_vs_baseline_pct > 0) IS TRUE AS trades_revenue_for_margin
FROM (SELECT *, unnest([-1.0, -1.5, -2.0])::DOUBLE AS e FROM break_even_grid)
