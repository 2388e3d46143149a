-- uses: merged_sales
SELECT
    id, sale_date, store_nbr, family, units, onpromotion,
    [
        strftime(sale_date, 'L1 %Y %m %a'),
        strftime(sale_date, 'L2 %Y %a ') || quarter(sale_date),
        strftime(sale_date, 'L3 %m %a'),
        strftime(sale_date, 'L4 %a'),
        'L5'
    ] AS cells
FROM merged_sales
WHERE NOT is_holiday
QUALIFY sum(units::DECIMAL(18, 3)) OVER (PARTITION BY store_nbr, sale_date) > 0
