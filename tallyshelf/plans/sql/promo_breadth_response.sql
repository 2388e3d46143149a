-- uses: matched_baseline
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY family ORDER BY onpromotion, sale_date, store_nbr) AS r,
        count(*) OVER (PARTITION BY family) AS n
    FROM matched_baseline
    WHERE expected_units IS NOT NULL
)
SELECT
    family,
    if(r = 1, 1, (10 * (r - 1) + n - 2) // nullif(n - 1, 0))::INT AS breadth_decile,
    count(*) AS promo_days,
    sum(units) AS observed_units,
    sum(expected_units) AS expected_units_observational,
    median(onpromotion) AS median_promotion_breadth,
    100 * (observed_units / nullif(expected_units_observational, 0) - 1) AS estimated_observational_uplift_pct
FROM numbered
GROUP BY 1, 2
