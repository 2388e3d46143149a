-- uses: promo_uplift, placebo_baselines
SELECT
    family,
    estimated_observational_uplift_pct AS real_estimated_uplift_pct,
    100 * (sum(units) / nullif(sum(expected_units), 0) - 1) AS placebo_estimated_uplift_pct,
    count(id) AS placebo_days,
    sum(units) AS placebo_observed_units,
    sum(expected_units) AS placebo_expected_units,
    100 * (SELECT count(*) FROM placebo_sample) / (SELECT count(*) FROM matched_baseline)
        AS placebo_calendar_coverage_pct
FROM promo_uplift
LEFT JOIN placebo_baselines USING (family)
GROUP BY 1, 2
