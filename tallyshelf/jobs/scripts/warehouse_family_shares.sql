-- Every product family with its total, its share of all units and its rank.
-- The windows see one row per family, and the assortment does not grow with the chain.
WITH families AS (
    SELECT family, sum(rint(units * 1000)) / 1000 AS total_units, avg(units) AS avg_units_per_row
    FROM daily_sales
    GROUP BY family
)
SELECT
    family,
    total_units,
    try_divide(100 * total_units, sum(total_units) OVER ()) AS share_pct,
    avg_units_per_row,
    bigint(rank() OVER (ORDER BY total_units DESC)) AS category_rank
FROM families
ORDER BY category_rank, family
