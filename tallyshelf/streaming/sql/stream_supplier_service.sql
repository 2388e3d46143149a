-- uses: purchase_order_fact
SELECT
    supplier_id,
    date_trunc('week', receipt_date)::DATE AS week_start,
    count(*) AS po_lines,
    count(*) FILTER (on_time_flag) AS on_time_lines,
    count(*) FILTER (in_full_flag) AS in_full_lines,
    sum(po_value) AS spend,
    100 * on_time_lines / po_lines AS on_time_pct
FROM purchase_order_fact
WHERE receipt_date IS NOT NULL
GROUP BY 1, 2
