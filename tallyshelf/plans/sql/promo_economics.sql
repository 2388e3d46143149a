-- uses: promo_uplift, priced_sales
WITH prices AS (
    SELECT
        family,
        weighted_avg(list_price_sim, greatest(b.units, 1e-9)) AS l,
        weighted_avg(net_price_sim, greatest(b.units, 1e-9)) AS p,
        weighted_avg(unit_cost_sim, greatest(b.units, 1e-9)) AS c,
        (l - c) / nullif(l, 0) AS m,
        1 - p / nullif(l, 0) AS d
    FROM matched_baseline b
    JOIN priced_sales USING (sale_date, store_nbr, family)
    WHERE baseline_level <> 'none'
    GROUP BY family
)
SELECT
    family, promo_days, observed_units_on_promo, expected_units_observational,
    l AS avg_list_price_sim,
    p AS avg_promo_price_sim,
    c AS avg_unit_cost_sim,
    observed_units_on_promo * (p - c) AS gm_promotion_scenario_sim,
    expected_units_observational * (l - c) AS gm_baseline_scenario_sim,
    gm_promotion_scenario_sim - gm_baseline_scenario_sim AS incremental_gross_margin_sim,
    observed_units_on_promo * (l - p) AS markdown_investment_sim,
    incremental_gross_margin_sim / nullif(markdown_investment_sim, 0) AS promo_roi_sim,
    m AS list_margin_rate_sim,
    100 * d AS discount_depth_pct_sim,
    if(round(m - d, 9) > 0, 100 * (m / (m - d) - 1), NULL) AS break_even_uplift_pct_sim,
    estimated_observational_uplift_pct,
    estimated_observational_uplift_pct - break_even_uplift_pct_sim AS uplift_gap_vs_break_even_pct_points
FROM promo_uplift
JOIN prices USING (family)
