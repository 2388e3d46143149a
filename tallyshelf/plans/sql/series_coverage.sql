SELECT
    store_nbr, family,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    count(*) AS row_count,
    last_date - first_date + 1 - row_count AS missing_days,
    count(*) FILTER (step > 1) AS gaps,
    coalesce(max(step) - 1, 0) AS longest_gap_days,
    row_count = (SELECT count(DISTINCT sale_date) FROM daily_sales) AS is_full
FROM (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_nbr, family ORDER BY sale_date) AS step
    FROM daily_sales
)
GROUP BY store_nbr, family
