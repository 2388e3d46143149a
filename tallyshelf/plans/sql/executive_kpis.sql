-- uses: commercial_monthly_mart, procurement_monthly_mart
SELECT
    coalesce(strftime(month_start, '%Y'), '(all)') AS period,
    coalesce(f.sourcing_group, '(all)') AS sourcing_group,
    sum(m.revenue_sim) AS revenue_sim,
    sum(m.gross_margin_sim) AS gross_margin_sim,
    100 * sum(m.gross_margin_sim) / nullif(sum(m.revenue_sim), 0) AS gross_margin_pct,
    100 * sum(markdown_value_sim) / nullif(sum(list_revenue_sim), 0) AS markdown_pct,
    coalesce(sum(po_value_sim), 0) AS po_value_sim,
    100 * sum(fulfilled_units_sim) / nullif(sum(observed_units), 0) AS fulfillment_pct,
    100 * sum(stockout_days_sim) / sum(days) AS oos_day_rate_pct
FROM (FROM commercial_monthly_mart UNION ALL BY NAME FROM procurement_monthly_mart) m
LEFT JOIN product_families f USING (family)
GROUP BY CUBE (strftime(month_start, '%Y'), f.sourcing_group)
HAVING count(days) > 0
