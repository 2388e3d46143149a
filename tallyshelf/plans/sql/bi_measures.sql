-- uses: commercial_monthly_mart, procurement_monthly_mart
SELECT
    coalesce(sourcing_group, '(unknown)') AS sourcing_group,
    coalesce(store_type, '(unknown)') AS store_type,
    sum(m.revenue_sim) AS revenue_sim,
    sum(gross_margin_sim) / nullif(sum(m.revenue_sim), 0) AS gross_margin_rate,
    sum(fulfilled_units_sim) / nullif(sum(fulfilled_units_sim + unfulfilled_units_sim), 0) AS sell_through_rate,
    avg(avg_inventory_units_sim) AS avg_inventory_units,
    avg(avg_inventory_value_sim) AS avg_inventory_value,
    sum(po_value_sim) AS spend_sim,
    sum(on_time_lines_sim) / sum(po_lines) AS on_time_rate,
    sum(in_full_lines_sim) / sum(po_lines) AS in_full_rate,
    sum(ppv_total_sim) / nullif(spend_sim, 0) AS ppv_rate,
    avg(avg_lead_time_days_sim) AS avg_lead_time_days
FROM (FROM commercial_monthly_mart UNION ALL BY NAME FROM procurement_monthly_mart) m
LEFT JOIN product_families USING (family)
LEFT JOIN store_master USING (store_nbr)
GROUP BY 1, 2
