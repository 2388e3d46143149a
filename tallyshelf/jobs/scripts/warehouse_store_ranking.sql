-- Every store with its total and its rank.
-- A plain rank() would sort all stores in one task. So the distinct totals are ranked within bands of
-- about 0.1% of their size, and each band adds the stores of the bands above it.
WITH stores AS (
    SELECT store_nbr, sum(rint(units * 1000)) / 1000 AS total_units, avg(units) AS avg_units_per_row
    FROM daily_sales
    GROUP BY store_nbr
),
ties AS (
    SELECT total_units, floor(sign(total_units) * log1p(abs(total_units)) * 1024) AS band, count(*) AS tied
    FROM stores
    GROUP BY total_units
),
bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS in_higher_bands
    FROM ties
    GROUP BY band
),
ranks AS (
    SELECT
        total_units,
        1 + in_higher_bands + sum(tied) OVER (PARTITION BY band ORDER BY total_units DESC) - tied AS sales_rank
    FROM ties
    JOIN bands USING (band)
)
SELECT store_nbr, city, province, store_type, total_units, avg_units_per_row, sales_rank
FROM stores
LEFT JOIN store_master USING (store_nbr)
JOIN ranks USING (total_units)
ORDER BY sales_rank, store_nbr
