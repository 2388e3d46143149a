-- uses: priced_sales, purchase_order_fact
SELECT
    f.store_nbr, f.family,
    CASE
        WHEN p.sale_date IS NOT NULL THEN 'booked'
        WHEN receipt_date > (SELECT max(sale_date) FROM priced_sales) THEN 'past_window'
        ELSE 'no_sales_row'
    END AS booking,
    count(*) AS po_lines,
    count(DISTINCT receipt_date) AS receipt_days,
    sum(received_qty::DECIMAL(18, 3))::DOUBLE AS received_qty
FROM purchase_order_fact f
LEFT JOIN priced_sales p ON p.store_nbr = f.store_nbr AND p.family = f.family AND p.sale_date = receipt_date
WHERE receipt_date IS NOT NULL AND received_qty IS NOT NULL
GROUP BY 1, 2, 3
