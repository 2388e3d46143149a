-- uses: purchase_order_fact
SELECT
    supplier_id, supplier_name,
    count(*) AS po_lines,
    count(DISTINCT po_id) AS purchase_orders,
    count(*) - count(receipt_date) AS open_lines,
    sum(po_value) AS spend,
    coalesce(sum(f.ppv_total), 0) AS ppv_total,
    100 * coalesce(sum(f.ppv_total), 0) / nullif(spend, 0) AS ppv_pct_of_spend,
    100 * avg(on_time_flag::INT) AS on_time_pct,
    100 * avg(in_full_flag::INT) AS in_full_pct,
    avg(actual_lead_time_days) AS avg_lead_time_days,
    f.planned_lead_time_days
FROM purchase_order_fact f
LEFT JOIN supplier_master USING (supplier_id)
GROUP BY supplier_id, supplier_name, f.planned_lead_time_days
