-- uses: promo_falsification, cross_family_displacement, promo_breadth_response
WITH displaced AS (
    SELECT event_kind, 100 * (sum(observed_units) / nullif(sum(expected_units), 0) - 1) AS pct
    FROM cross_family_displacement
    GROUP BY event_kind
)
SELECT
    (SELECT 100 * (sum(observed_units_on_promo) / nullif(sum(expected_units_observational), 0) - 1) FROM promo_uplift)
        AS uplift_pct,
    (SELECT 100 * (sum(placebo_observed_units) / nullif(sum(placebo_expected_units), 0) - 1) FROM promo_falsification)
        AS placebo_uplift_pct,
    (SELECT pct FROM displaced WHERE event_kind = 'real') AS displacement_real_pct,
    (SELECT pct FROM displaced WHERE event_kind = 'placebo') AS displacement_placebo_pct,
    median(median_promotion_breadth) FILTER (breadth_decile = 1) AS decile1_breadth,
    median(estimated_observational_uplift_pct) FILTER (breadth_decile = 1) AS decile1_uplift_pct,
    median(median_promotion_breadth) FILTER (breadth_decile = 10) AS decile10_breadth,
    median(estimated_observational_uplift_pct) FILTER (breadth_decile = 10) AS decile10_uplift_pct
FROM promo_breadth_response
