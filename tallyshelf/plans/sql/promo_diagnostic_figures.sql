-- uses: promo_uplift, promo_falsification, cross_family_displacement
-- The diagnostics report without its warning.
SELECT
    if(grouping(u.family) = 1, 'chain', 'family') AS scope,
    coalesce(u.family, '(all)') AS family,
    sum(u.observed_units_on_promo) AS observed_units_on_promo,
    sum(u.expected_units_observational) AS expected_units_observational,
    100 * (sum(u.observed_units_on_promo) / nullif(sum(u.expected_units_observational), 0) - 1)
        AS real_estimated_uplift_pct,
    sum(f.placebo_days)::BIGINT AS placebo_days,
    sum(f.placebo_observed_units) AS placebo_observed_units,
    sum(f.placebo_expected_units) AS placebo_expected_units,
    100 * (sum(f.placebo_observed_units) / nullif(sum(f.placebo_expected_units), 0) - 1)
        AS placebo_estimated_uplift_pct,
    max(f.placebo_calendar_coverage_pct) AS placebo_calendar_coverage_pct,
    sum(r.observed_units) AS cross_family_observed_units_real,
    sum(r.expected_units) AS cross_family_expected_units_real,
    100 * (sum(r.observed_units) / nullif(sum(r.expected_units), 0) - 1) AS cross_family_displacement_real_pct,
    sum(p.observed_units) AS cross_family_observed_units_placebo,
    sum(p.expected_units) AS cross_family_expected_units_placebo,
    100 * (sum(p.observed_units) / nullif(sum(p.expected_units), 0) - 1) AS cross_family_displacement_placebo_pct
FROM promo_uplift u
JOIN promo_falsification f ON f.family = u.family
LEFT JOIN cross_family_displacement r ON r.family = u.family AND r.event_kind = 'real'
LEFT JOIN cross_family_displacement p ON p.family = u.family AND p.event_kind = 'placebo'
GROUP BY ROLLUP (u.family)
HAVING count(*) > 0
