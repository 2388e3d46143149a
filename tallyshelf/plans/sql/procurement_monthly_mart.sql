-- uses: purchase_order_fact
SELECT
    date_trunc('month', receipt_date)::DATE AS month_start, store_nbr, family, supplier_id,
    count(*)::INT AS po_lines,
    sum(ordered_qty) AS ordered_qty_sim,
    coalesce(sum(received_qty), 0) AS received_qty_sim,
    sum(po_value) AS po_value_sim,
    coalesce(sum(ppv_total), 0) AS ppv_total_sim,
    (count(*) FILTER (on_time_flag))::INT AS on_time_lines_sim,
    (count(*) FILTER (in_full_flag))::INT AS in_full_lines_sim,
    avg(actual_lead_time_days) AS avg_lead_time_days_sim
FROM purchase_order_fact
WHERE receipt_date IS NOT NULL
GROUP BY 1, 2, 3, 4
