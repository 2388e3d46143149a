-- uses: promo_frame
SELECT id, sale_date, store_nbr, family, units, needed, available
FROM (
    SELECT
        *,
        count(*) FILTER (onpromotion > 0) OVER (PARTITION BY store_nbr, family, cells[3]) AS needed,
        count(*) FILTER (onpromotion <= 0) OVER (PARTITION BY store_nbr, family, cells[3]) AS available
    FROM promo_frame
)
WHERE onpromotion <= 0
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, cells[3] ORDER BY md5('42|' || id), id) <= needed
