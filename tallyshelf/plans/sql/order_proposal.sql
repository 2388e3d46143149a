-- uses: stock_ledger, family_sourcing
-- The proposal for a given table forecast_publish, which no SQL can state.
WITH limits AS (
    SELECT (SELECT max(sale_date) FROM daily_sales) AS cut_off, (SELECT max(sale_date) FROM forecast_horizon) AS last_day
),
open_lines AS (
    SELECT
        store_nbr, family,
        sum(ordered_qty) FILTER (requested_delivery_date <= cut_off) AS overdue,
        sum(ordered_qty) FILTER (requested_delivery_date > cut_off AND requested_delivery_date <= last_day) AS inbound
    FROM purchase_order_fact, limits
    WHERE order_date <= cut_off AND coalesce(receipt_date > cut_off, true)
    GROUP BY ALL
)
SELECT
    store_nbr, family, supplier_id, order_multiple,
    round(forecast, 3) AS forecast_units,
    coalesce(stock, 0) AS stock_on_hand,
    round(coalesce(overdue, 0), 3) AS overdue_qty,
    round(coalesce(inbound, 0), 3) AS inbound_qty,
    round(greatest(forecast_units - stock_on_hand - inbound_qty, 0), 3) AS net_need,
    floor(net_need / order_multiple) * order_multiple AS proposed_qty,
    net_need - proposed_qty AS remainder_units
FROM (SELECT store_nbr, family, sum(forecast_units) AS forecast FROM forecast_publish GROUP BY ALL)
JOIN family_sourcing USING (family)
JOIN supplier_master ON supplier_id = primary_supplier_id AND order_multiple > 0
LEFT JOIN (SELECT store_nbr, family, arg_max(closing_stock, sale_date) AS stock FROM stock_ledger GROUP BY ALL)
    USING (store_nbr, family)
LEFT JOIN open_lines USING (store_nbr, family)
