-- uses: priced_sales, purchase_order_fact
WITH RECURSIVE received AS (
    SELECT receipt_date AS sale_date, store_nbr, family, sum(round(received_qty * 1000)::BIGINT)::BIGINT AS amount
    FROM purchase_order_fact
    GROUP BY ALL
),
days AS MATERIALIZED (
    SELECT
        *,
        round(units * 1000)::BIGINT AS demand,
        coalesce(amount, 0) AS inflow,
        row_number() OVER series AS n,
        sale_date < min(sale_date) OVER series + 90 AS is_early
    FROM priced_sales
    LEFT JOIN received USING (sale_date, store_nbr, family)
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY sale_date)
),
openings(store_nbr, family, n, opening) AS (
    SELECT store_nbr, family, 1::BIGINT, 1000 * greatest(round_even(14 * sum(demand) / (1000 * count(*)), 0), 0)::BIGINT
    FROM days
    WHERE is_early
    GROUP BY store_nbr, family
    UNION ALL
    SELECT store_nbr, family, n + 1, opening + inflow - least(demand, opening + inflow)
    FROM openings
    JOIN days USING (store_nbr, family, n)
)
SELECT
    sale_date, store_nbr, family,
    demand / 1000 AS observed_units,
    inflow / 1000 AS receipts,
    opening / 1000 AS opening_stock,
    (opening + inflow) / 1000 AS available,
    least(demand, opening + inflow) / 1000 AS fulfilled_units_sim,
    greatest(demand - opening - inflow, 0) / 1000 AS unfulfilled_units_sim,
    greatest(opening + inflow - demand, 0) / 1000 AS closing_stock,
    closing_stock * unit_cost_sim AS inventory_value_at_cost_sim,
    fulfilled_units_sim * net_price_sim AS fulfilled_revenue_sim,
    fulfilled_units_sim * unit_cost_sim AS fulfilled_cogs_sim,
    fulfilled_revenue_sim - fulfilled_cogs_sim AS fulfilled_margin_sim,
    unfulfilled_units_sim > 0 AS stockout_day_sim,
    closing_stock = 0 AS zero_stock_day_sim
FROM days
JOIN openings USING (store_nbr, family, n)
