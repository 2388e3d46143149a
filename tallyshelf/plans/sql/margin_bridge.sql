-- uses: stock_ledger
WITH sold AS (
    SELECT
        family,
        year(sale_date) AS year,
        sum(fulfilled_units_sim::DECIMAL(18, 3))::DOUBLE AS u,
        sum(fulfilled_revenue_sim) / u AS p,
        sum(fulfilled_cogs_sim) / u AS c,
        sum(fulfilled_margin_sim) AS margin
    FROM stock_ledger
    GROUP BY 1, 2
),
cells AS (
    SELECT family, unnest((SELECT generate_series(min(year) + 1, max(year)) FROM sold))::INT AS year
    FROM (SELECT DISTINCT family FROM sold)
)
SELECT
    cells.*,
    if(a.u > 0 AND b.u > 0, 'normal', 'assortment_change') AS bridge_case,
    coalesce(a.margin, 0) - coalesce(b.margin, 0) AS margin_change_sim,
    if(bridge_case = 'normal', (a.u - b.u) * (b.p - b.c), margin_change_sim) AS volume_effect_sim,
    if(bridge_case = 'normal', (a.p - b.p) * a.u, 0) AS price_effect_sim,
    if(bridge_case = 'normal', (b.c - a.c) * a.u, 0) AS cost_effect_sim
FROM cells
LEFT JOIN sold a ON a.family = cells.family AND a.year = cells.year
LEFT JOIN sold b ON b.family = cells.family AND b.year = cells.year - 1
