-- uses: commercial_monthly_mart
WITH totals AS (
    SELECT
        grain, member,
        sum(revenue_sim) AS revenue_sim,
        sum(gross_margin_sim) AS gross_margin_sim,
        sum(markdown_value_sim) AS markdown_value_sim,
        sum(list_revenue_sim) AS list_revenue_sim,
        sum(observed_units) AS observed_units,
        sum(fulfilled_units_sim) AS fulfilled_units_sim,
        sum(unfulfilled_units_sim) AS unfulfilled_units_sim,
        sum(stockout_days_sim)::BIGINT AS stockout_days_sim,
        sum(days)::BIGINT AS days,
        sum(avg_inventory_value_sim) AS summed_inventory_value_sim
    FROM (
        SELECT *, unnest(['month', 'family']) AS grain, unnest([strftime(month_start, '%Y-%m'), family]) AS member
        FROM commercial_monthly_mart
    )
    GROUP BY grain, member
)
SELECT
    *,
    100 * gross_margin_sim / nullif(revenue_sim, 0) AS gross_margin_pct,
    100 * markdown_value_sim / nullif(list_revenue_sim, 0) AS markdown_pct,
    100 * fulfilled_units_sim / nullif(observed_units, 0) AS fulfillment_pct,
    100 * stockout_days_sim / days AS oos_day_rate_pct,
    row_number() OVER (PARTITION BY grain ORDER BY revenue_sim DESC, member) AS revenue_rank
FROM totals
