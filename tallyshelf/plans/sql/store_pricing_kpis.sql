-- uses: pricing_kpis
WITH baskets AS (
    SELECT store_nbr, sum(l.fulfilled_units_sim * k.revenue_sim / greatest(k.fulfilled_units_sim, 1)) AS expected
    FROM stock_ledger l
    JOIN pricing_kpis k USING (family)
    GROUP BY store_nbr
)
SELECT * EXCLUDE (family, expected), 100 * (revenue_sim / nullif(expected, 0) - 1) AS price_position_vs_chain_pct_sim
FROM revenue_figures
JOIN baskets USING (store_nbr)
