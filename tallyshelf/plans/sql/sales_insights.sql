-- uses: cleaned_sales, complete_years
WITH leaders AS (
    SELECT family, sum(units::DECIMAL(18, 3)) AS total
    FROM daily_sales
    GROUP BY family
    ORDER BY total DESC, family
    LIMIT 3
),
months AS (
    SELECT sum(units) AS units, if(min(oil_price) = max(oil_price), min(oil_price), avg(oil_price)) AS price
    FROM cleaned_sales
    GROUP BY year, month
)
SELECT
    (SELECT 100 * (arg_max_null(units, year) / nullif(arg_min_null(units, year), 0) - 1) FROM complete_years)
        AS growth_pct,
    100 * (avg(units) FILTER (is_weekend) / nullif(avg(units) FILTER (NOT is_weekend), 0) - 1) AS weekend_uplift_pct,
    100 * (avg(units) FILTER (is_holiday) / nullif(avg(units) FILTER (NOT is_holiday), 0) - 1) AS holiday_uplift_pct,
    100 * (avg(units) FILTER (is_payday) / nullif(avg(units) FILTER (NOT is_payday), 0) - 1) AS payday_uplift_pct,
    100 * (avg(units) FILTER (onpromotion > 0) / nullif(avg(units) FILTER (onpromotion <= 0), 0) - 1)
        AS promo_uplift_pct,
    (SELECT coalesce(list(family ORDER BY total DESC, family), []) FROM leaders) AS top3_families,
    100 * (SELECT sum(total) FROM leaders) / nullif(sum(units), 0) AS top3_share_pct,
    (SELECT nullif(corr(units, price), 'NaN') FROM months) AS oil_sales_correlation
FROM cleaned_sales
