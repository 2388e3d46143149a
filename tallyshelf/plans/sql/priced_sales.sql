WITH terms AS (
    SELECT
        *,
        pow(1.02, datediff('month', DATE '2013-01-01', sale_date) / 12) AS inflation,
        quantile_cont(onpromotion, 0.95) FILTER (onpromotion > 0) OVER (PARTITION BY family) AS q
    FROM daily_sales
    JOIN product_families USING (family)
    LEFT JOIN store_price_index USING (store_nbr)
)
SELECT
    sale_date, store_nbr, family, units, onpromotion,
    base_price * inflation * coalesce(price_index, 1) AS list_price_sim,
    if(onpromotion > 0, 0.05 + 0.25 * least(onpromotion / q, 1), 0) AS discount_pct_sim,
    list_price_sim * (1 - discount_pct_sim) AS net_price_sim,
    base_price * cost_ratio * inflation AS unit_cost_sim,
    units * net_price_sim AS revenue_sim,
    units * unit_cost_sim AS cogs_sim,
    revenue_sim - cogs_sim AS gross_margin_sim
FROM terms
