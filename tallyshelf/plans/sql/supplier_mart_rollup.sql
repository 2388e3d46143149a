-- uses: procurement_monthly_mart
SELECT
    supplier_id,
    sum(m.po_lines)::BIGINT AS po_lines,
    sum(ordered_qty_sim) AS ordered_qty_sim,
    sum(received_qty_sim) AS received_qty_sim,
    sum(m.po_value_sim) AS po_value_sim,
    sum(m.ppv_total_sim) AS ppv_total_sim,
    100 * sum(on_time_lines_sim) / sum(m.po_lines) AS on_time_pct,
    100 * sum(in_full_lines_sim) / sum(m.po_lines) AS in_full_pct,
    100 * sum(m.ppv_total_sim) / nullif(sum(m.po_value_sim), 0) AS ppv_pct_of_spend,
    avg(m.avg_lead_time_days_sim) AS avg_lead_time_days_sim,
    weighted_avg(m.avg_lead_time_days_sim, m.po_lines) AS line_weighted_lead_time_days_sim,
    supplier_name, sourcing_group, price_factor, late_rate
FROM procurement_monthly_mart m
LEFT JOIN supplier_master USING (supplier_id)
GROUP BY supplier_id, supplier_name, sourcing_group, price_factor, late_rate
