-- uses: placebo_sample
WITH placed AS (SELECT *, unnest(cells) AS cell FROM promo_frame WHERE onpromotion <= 0),
medians AS (
    SELECT store_nbr, family, cell, median(units) AS typical
    FROM placed
    ANTI JOIN placebo_sample USING (id)
    GROUP BY ALL
    HAVING count(*) >= if(cell LIKE 'L1%', 3, 8)
)
SELECT id, sale_date, store_nbr, family, units, arg_min(typical, cell) AS expected_units
FROM placed
SEMI JOIN placebo_sample USING (id)
JOIN medians USING (store_nbr, family, cell)
GROUP BY 1, 2, 3, 4, 5
