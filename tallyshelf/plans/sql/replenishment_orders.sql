-- uses: weekly_demand, family_sourcing
WITH totals AS (
    SELECT
        *,
        sum(round(greatest(demand_next_week, 0) * 1000)::BIGINT)
            OVER (PARTITION BY store_nbr, family ORDER BY week_start) AS target,
        (target // (1000 * order_multiple) * order_multiple)::DOUBLE AS cumulative_ordered
    FROM weekly_demand
    JOIN family_sourcing USING (family)
    JOIN supplier_master ON supplier_id = primary_supplier_id
    WHERE order_multiple > 0
)
SELECT
    store_nbr, family,
    week_start + 7 AS requested_delivery_date,
    order_multiple,
    target / 1000 AS cumulative_target,
    cumulative_ordered,
    cumulative_ordered - lag(cumulative_ordered, 1, 0) OVER (PARTITION BY store_nbr, family ORDER BY week_start)
        AS ordered_qty,
    standard_cost
FROM totals
QUALIFY ordered_qty > 0
