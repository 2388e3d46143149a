-- uses: purchase_order_fact, family_sourcing
WITH totals AS (
    SELECT
        family, supplier_id,
        CASE supplier_id WHEN primary_supplier_id THEN 'primary' WHEN secondary_supplier_id THEN 'secondary'
            ELSE 'other' END AS supplier_role,
        count(*) AS po_lines,
        sum(ordered_qty) AS ordered_qty,
        coalesce(sum(received_qty), 0) AS received_qty,
        sum(po_value) AS spend,
        coalesce(sum(ppv_total), 0) AS ppv_total
    FROM purchase_order_fact
    LEFT JOIN family_sourcing USING (family)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    spend / nullif(ordered_qty, 0) AS avg_unit_price,
    ppv_total / nullif(received_qty, 0) AS ppv_per_unit,
    100 * ppv_total / nullif(spend, 0) AS ppv_pct_of_spend
FROM totals
