-- uses: matched_baseline
SELECT
    family,
    count(expected_units) AS promo_days,
    count(*) - promo_days AS promo_days_excluded,
    sum(units) FILTER (baseline_level <> 'none') AS observed_units_on_promo,
    sum(expected_units) AS expected_units_observational,
    100 * (observed_units_on_promo / nullif(expected_units_observational, 0) - 1) AS estimated_observational_uplift_pct,
    avg(if(baseline_level = 'L1', 100, 0)) AS baseline_l1_share_pct,
    avg(if(baseline_level = 'L2', 100, 0)) AS baseline_l2_share_pct,
    avg(if(baseline_level = 'L3', 100, 0)) AS baseline_l3_share_pct,
    avg(if(baseline_level = 'L4', 100, 0)) AS baseline_l4_share_pct,
    avg(if(baseline_level = 'L5', 100, 0)) AS baseline_l5_share_pct,
    median(onpromotion) AS median_promotion_breadth
FROM matched_baseline
GROUP BY family
HAVING promo_days > 0
