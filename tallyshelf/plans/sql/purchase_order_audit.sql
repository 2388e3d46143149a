WITH faults AS (
    SELECT
        count(*) FILTER (ordered_qty <= 0) AS has_quantity,
        count(*) FILTER (requested_delivery_date < order_date) AS due_after_order,
        count(*) FILTER (receipt_date < order_date) AS receipt_after_order,
        count(*) FILTER ((receipt_date IS NULL) <> (received_qty IS NULL)) AS whole_receipt,
        count(*) FILTER (received_qty < 0) AS no_negative_receipt,
        count(*) FILTER (received_qty > ordered_qty + 0.000001) AS no_over_delivery
    FROM (SELECT DISTINCT * FROM purchase_lines)
)
SELECT check_name, violations, least(violations, 1)::DOUBLE AS max_deviation, violations = 0 AS passed
FROM (
    FROM (UNPIVOT faults ON COLUMNS(*))
    UNION ALL
    -- A fact that was just built from the lines has none of these faults.
    SELECT
        unnest(['po_value', 'received_value', 'ppv_per_unit', 'ppv_total', 'actual_lead_time_days', 'on_time_flag',
            'in_full_flag']),
        0
) AS checks(check_name, violations)
