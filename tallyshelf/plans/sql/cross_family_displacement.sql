-- uses: matched_baseline, placebo_baselines
WITH store_days AS (
    SELECT store_nbr, sale_date, sum(units) AS observed, sum(expected_units) AS expected
    FROM frame_baselines
    WHERE onpromotion <= 0 AND baseline_level <> 'none'
    GROUP BY ALL
),
happenings AS (
    SELECT family, 'real' AS event_kind, store_nbr, sale_date FROM matched_baseline WHERE baseline_level <> 'none'
    UNION ALL
    SELECT family, 'placebo', store_nbr, sale_date FROM placebo_baselines
)
SELECT
    family, event_kind,
    count(*) AS events,
    sum(observed) AS observed_units,
    sum(expected) AS expected_units,
    100 * (observed_units / nullif(expected_units, 0) - 1) AS displacement_pct
FROM happenings
JOIN store_days USING (store_nbr, sale_date)
GROUP BY family, event_kind
