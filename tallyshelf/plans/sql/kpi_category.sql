SELECT
    family,
    sum(units::DECIMAL(18, 3))::DOUBLE AS total_units,
    avg(units) AS avg_units_per_row,
    100 * total_units / (SELECT nullif(sum(units::DECIMAL(18, 3)), 0) FROM daily_sales) AS share_pct,
    rank() OVER (ORDER BY total_units DESC) AS category_rank,
    avg(units) FILTER (onpromotion <= 0) AS avg_units_no_promo,
    avg(units) FILTER (onpromotion > 0) AS avg_units_with_promo,
    100 * (avg_units_with_promo / nullif(avg_units_no_promo, 0) - 1) AS promo_uplift_pct
FROM daily_sales
GROUP BY family
