-- uses: scenario_baseline
WITH marked AS (
    SELECT
        *,
        scenario = 'S1_margin_protection'
            AND round(margin_rate - (SELECT median(margin_rate) FROM scenario_baseline), 9) < 0 AS protects,
        scenario = 'S2_availability_first'
            AND oos_day_rate_pct >= (SELECT quantile_cont(oos_day_rate_pct, 0.75) FROM scenario_baseline) AS switches,
        scenario = 'S3_growth_promotion' AND uplift_gap > 0 AS promotes
    FROM (
        SELECT *, unnest(['S0_baseline', 'S1_margin_protection', 'S2_availability_first', 'S3_growth_promotion'])
            AS scenario
        FROM scenario_baseline
    )
)
SELECT
    scenario, family,
    if(protects, 50 * discount_pct / (100 - discount_pct), if(promotes, -5, 0)) AS price_change_pct,
    if(switches, reliable_price_uplift, 1) AS cost_factor,
    if(switches AND current_in_full <> 1, least(greatest((1 - reliable_in_full) / (1 - current_in_full), 0), 1), 1)
        AS shortfall_factor
FROM marked
