-- uses: elasticity_grid
SELECT family, revenue_change_vs_baseline_pct, margin_change_vs_baseline_pct
FROM elasticity_grid
WHERE price_change_pct = 5 AND elasticity_assumption = -1.5 AND trades_revenue_for_margin
