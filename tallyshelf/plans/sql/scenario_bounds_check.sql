-- uses: pricing_kpis
SELECT *, (metric_value BETWEEN lower_bound AND upper_bound) IS TRUE AS in_bounds
FROM (
    SELECT 'demand_margin', 100 * sum(gross_margin_sim) / nullif(sum(revenue_sim), 0), 20::DOUBLE, 28::DOUBLE
    FROM priced_sales
    UNION ALL
    SELECT 'gross_margin', 100 * sum(gross_margin_sim) / nullif(sum(revenue_sim), 0), 20, 28 FROM pricing_kpis
    UNION ALL
    SELECT 'markdown', 100 * sum(markdown_value_sim) / nullif(sum(list_revenue_sim), 0), 2, 20 FROM pricing_kpis
    UNION ALL
    SELECT 'fulfillment', 100 * sum(fulfilled_units_sim) / nullif(sum(observed_units), 0), 95, 100 FROM stock_ledger
    UNION ALL
    SELECT 'stockout_days', 100 * avg(stockout_day_sim::INT), 0.5, 10 FROM stock_ledger
    UNION ALL
    SELECT 'on_time', 100 * avg(on_time_flag::INT), 80, 92 FROM purchase_order_fact
    UNION ALL
    SELECT 'in_full', 100 * avg(in_full_flag::INT), 90, 97 FROM purchase_order_fact
) AS metrics(metric, metric_value, lower_bound, upper_bound)
