-- uses: scenario_scores, commercial_monthly_mart, margin_bridge, break_even_grid
WITH mart AS (
    SELECT family, sum(revenue_sim) AS revenue, sum(fulfilled_units_sim) AS units
    FROM commercial_monthly_mart
    GROUP BY family
),
items(audit, l, r) AS (
    SELECT unnest(['ledger_margin', 'ledger_cogs']), unnest([fulfilled_margin, fulfilled_cogs]),
        unnest([gross_margin_sim, cogs_sim])
    FROM inventory_kpis FULL JOIN pricing_kpis USING (family)
    UNION ALL
    SELECT unnest(['mart_revenue', 'mart_units']), unnest([revenue, units]), unnest([revenue_sim, fulfilled_units_sim])
    FROM mart FULL JOIN pricing_kpis USING (family)
    UNION ALL
    SELECT 'revenue_views', revenue_sim + unfulfilled_revenue_sim, demand_revenue_sim FROM pricing_kpis
    UNION ALL
    SELECT 'scenario_anchor', s.revenue_sim, p.revenue_sim
    FROM scenario_scores s LEFT JOIN pricing_kpis p USING (family)
    WHERE scenario = 'S0_baseline'
    UNION ALL
    SELECT 'bridge', volume_effect_sim + price_effect_sim + cost_effect_sim, margin_change_sim FROM margin_bridge
    UNION ALL
    SELECT 'break_even', baseline_units_sim * break_even_volume_ratio_sim * (new_price_sim - avg_unit_cost_sim),
        baseline_margin_sim
    FROM break_even_grid
    WHERE feasibility_flag = 'feasible'
    UNION ALL
    SELECT 'promotion', gm_promotion_scenario_sim - gm_baseline_scenario_sim, incremental_gross_margin_sim
    FROM promo_economics
),
audits(audit) AS (
    SELECT unnest(['ledger_margin', 'ledger_cogs', 'mart_revenue', 'mart_units', 'revenue_views', 'scenario_anchor',
        'bridge', 'break_even', 'promotion'])
)
SELECT
    audit,
    count(items.audit) AS compared,
    coalesce(sum(l), 0) AS left_total,
    coalesce(sum(r), 0) AS right_total,
    compared - count(*) FILTER (abs(l - r) <= 1e-6 * greatest(abs(r), 1)) AS failures,
    failures = 0 AS passed
FROM audits
LEFT JOIN items USING (audit)
GROUP BY audit
