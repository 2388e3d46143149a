SELECT DISTINCT
    po_line_id,
    printf('PO-%02d-%s-%s', store_nbr, supplier_id, strftime(order_date, '%Y%m%d')) AS po_id,
    order_date, requested_delivery_date, receipt_date, store_nbr, family, supplier_id, planned_lead_time_days,
    (receipt_date - order_date)::INT AS actual_lead_time_days,
    ordered_qty, received_qty, standard_cost, po_unit_price,
    ordered_qty * po_unit_price AS po_value,
    received_qty * po_unit_price AS received_value,
    po_unit_price - standard_cost AS ppv_per_unit,
    ppv_per_unit * received_qty AS ppv_total,
    receipt_date <= requested_delivery_date AS on_time_flag,
    received_qty >= ordered_qty - 0.000001 AS in_full_flag,
    CASE
        WHEN m.supplier_id IS NULL THEN 'unknown_supplier'
        WHEN receipt_date < order_date THEN 'receipt_before_order'
        WHEN received_qty > ordered_qty + 0.000001 THEN 'over_delivery'
    END AS issue
FROM purchase_lines
LEFT JOIN supplier_master m USING (supplier_id)
WHERE ordered_qty > 0
