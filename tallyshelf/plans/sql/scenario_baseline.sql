-- uses: pricing_kpis, inventory_kpis, promo_economics, family_sourcing
SELECT
    family, p.observed_units,
    avg_net_price_sim AS net_price,
    p.avg_list_price_sim AS list_price,
    p.avg_unit_cost_sim AS unit_cost,
    markdown_pct_sim AS discount_pct,
    gross_margin_sim / revenue_sim AS margin_rate,
    unfulfilled_units / i.observed_units AS shortfall_rate,
    avg_inventory_value,
    simulated_oos_day_rate_pct AS oos_day_rate_pct,
    po_value,
    uplift_gap_vs_break_even_pct_points AS uplift_gap,
    reliable.supplier_id AS reliable_supplier_id,
    coalesce(reliable.price_factor / nullif(main.price_factor, 0), 1) AS reliable_price_uplift,
    reliable.in_full_rate AS reliable_in_full,
    main.in_full_rate AS current_in_full
FROM pricing_kpis p
JOIN inventory_kpis i USING (family)
JOIN (SELECT family, sum(po_value) AS po_value FROM purchase_order_fact GROUP BY family) USING (family)
JOIN family_sourcing USING (family)
LEFT JOIN promo_economics USING (family)
JOIN supplier_master main ON main.supplier_id = primary_supplier_id
JOIN supplier_master backup ON backup.supplier_id = secondary_supplier_id
JOIN supplier_master reliable
    ON reliable.supplier_id = if(backup.late_rate < main.late_rate, secondary_supplier_id, primary_supplier_id)
WHERE fulfilled_units_sim > 0 AND revenue_sim > 0 AND list_revenue_sim > 0
