-- uses: replenishment_orders
WITH drawn AS (
    SELECT
        *,
        ('0x' || md5(concat_ws('|', 42, store_nbr, family, requested_delivery_date))[:13])::BIGINT / pow(16, 13) < 0.7
            AS is_primary
    FROM replenishment_orders
    JOIN family_sourcing USING (family)
)
SELECT
    store_nbr, family, requested_delivery_date, ordered_qty, supplier_id, is_primary,
    requested_delivery_date - planned_lead_time_days AS order_date,
    printf('PO-%02d-%s-%s', store_nbr, supplier_id, strftime(order_date, '%Y%m%d')) AS po_id
FROM drawn
JOIN supplier_master ON supplier_id = if(is_primary, primary_supplier_id, secondary_supplier_id)
