-- uses: pricing_kpis, promo_economics, family_sourcing
SELECT
    family,
    coalesce(family_group, 'Other') AS family_group,
    base_price AS base_price_sim,
    cost_ratio AS cost_ratio_sim,
    1 - cost_ratio AS target_gross_margin_pct_sim,
    sourcing_group, primary_supplier_id, gross_margin_pct_sim, markdown_pct_sim, break_even_uplift_pct_sim,
    estimated_observational_uplift_pct
FROM pricing_kpis
JOIN product_families USING (family)
JOIN family_sourcing USING (family, sourcing_group)
LEFT JOIN promo_economics USING (family)
