-- uses: promo_frame
WITH placed AS (SELECT *, unnest(cells) AS cell FROM promo_frame),
medians AS (
    SELECT store_nbr, family, cell, median(units) AS typical
    FROM placed
    WHERE onpromotion <= 0
    GROUP BY ALL
    HAVING count(*) >= if(cell LIKE 'L1%', 3, 8)
)
SELECT
    id, sale_date, store_nbr, family, units, onpromotion,
    arg_min(typical, medians.cell) AS expected_units,
    coalesce(min(medians.cell)[:2], 'none') AS baseline_level
FROM placed
LEFT JOIN medians USING (store_nbr, family, cell)
GROUP BY 1, 2, 3, 4, 5, 6
