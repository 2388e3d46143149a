-- uses: priced_sales
WITH families AS (
    SELECT
        family,
        count(*) AS row_count,
        count(*) FILTER (onpromotion > 0) AS promo_rows,
        100 * avg(discount_pct_sim) FILTER (onpromotion > 0) AS avg_discount_pct_sim,
        sum(units) AS units,
        sum(revenue_sim) AS revenue_sim,
        sum(cogs_sim) AS cogs_sim,
        100 * sum(gross_margin_sim) / nullif(sum(revenue_sim), 0) AS gross_margin_pct_sim
    FROM priced_sales
    GROUP BY family
),
rated AS (SELECT family, round(gross_margin_pct_sim, 9) AS margin FROM families WHERE margin IS NOT NULL)
SELECT
    *,
    family IN (SELECT family FROM rated ORDER BY margin, family LIMIT 3) AS is_lowest3,
    family IN (SELECT family FROM rated ORDER BY margin DESC, family LIMIT 3) AS is_highest3
FROM families
