-- uses: commercial_monthly_mart, family_dimension
WITH sliced AS (
    SELECT m.*, period, chosen_group, by_month, if(by_month, strftime(month_start, '%Y-%m'), family) AS member
    FROM commercial_monthly_mart m JOIN product_families USING (family),
        unnest([strftime(month_start, '%Y'), '(all)']) AS periods(period),
        unnest([sourcing_group, '(all)']) AS sourcing_groups(chosen_group),
        unnest([true, false]) AS grains(by_month)
),
totals AS (
    SELECT
        period, chosen_group, by_month, member,
        sum(revenue_sim) AS revenue,
        100 * sum(gross_margin_sim) / nullif(sum(revenue_sim), 0) AS margin,
        sum(avg_inventory_value_sim) AS inventory,
        100 * sum(markdown_value_sim) / nullif(sum(list_revenue_sim), 0) AS markdown,
        100 * sum(stockout_days_sim) / sum(days) AS oos,
        100 * round(sum(fulfilled_units_sim), 3) / nullif(round(sum(observed_units), 3), 0) AS fulfillment
    FROM sliced
    GROUP BY ALL
),
shown AS (
    SELECT
        period, chosen_group, member, unnest(['monthly_revenue', 'monthly_margin', 'monthly_inventory']) AS panel,
        unnest([revenue, margin, inventory]) AS panel_value, 0 AS direction
    FROM totals
    WHERE by_month
    UNION ALL
    SELECT
        period, chosen_group, member,
        unnest(['family_margin', 'family_markdown', 'uplift_gap', 'top_revenue', 'highest_oos', 'lowest_fulfillment']),
        unnest([margin, markdown, estimated_observational_uplift_pct - break_even_uplift_pct_sim, revenue, oos,
            fulfillment]),
        unnest([0, 0, 0, -1, -1, 1])
    FROM totals LEFT JOIN family_dimension ON family = member
    WHERE NOT by_month
)
SELECT
    period, chosen_group AS sourcing_group, panel, member, panel_value,
    if(direction = 0, NULL, row_number() OVER (
        PARTITION BY period, chosen_group, panel ORDER BY round(direction * panel_value, 8), member
    ))::INT AS list_position
FROM shown
WHERE panel_value IS NOT NULL
QUALIFY coalesce(list_position, 0) <= 10
