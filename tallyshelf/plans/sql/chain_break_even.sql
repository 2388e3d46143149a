-- uses: break_even_grid
SELECT
    price_change_pct,
    m AS margin_rate_sim,
    if(round(m + price_change_pct / 100, 9) > 0, m / (m + price_change_pct / 100), NULL) AS break_even_volume_ratio_sim,
    100 * (break_even_volume_ratio_sim - 1) AS break_even_volume_change_pct_sim,
    if(round(m + price_change_pct / 100, 9) > 0, 'feasible', 'margin_cannot_be_restored') AS feasibility_flag
FROM (
    SELECT price_change_pct, sum(baseline_margin_sim) / sum(baseline_revenue_sim) AS m
    FROM break_even_grid
    GROUP BY price_change_pct
)
