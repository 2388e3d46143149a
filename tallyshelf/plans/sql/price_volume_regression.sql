-- uses: priced_sales
SELECT
    family,
    count(*) AS n_rows,
    CASE WHEN count(DISTINCT net_price_sim) > 1
        THEN if(count(DISTINCT units) > 1, regr_slope(ln(units), ln(net_price_sim)), 0) END AS log_log_slope,
    CASE WHEN count(DISTINCT net_price_sim) > 1 AND count(DISTINCT units) > 1
        THEN regr_r2(ln(units), ln(net_price_sim)) END AS r_squared,
    'Not an elasticity estimate: the modelled price follows promotion breadth, which itself moves with demand.'
        AS interpretation_warning
FROM priced_sales
WHERE units > 0 AND net_price_sim > 0
GROUP BY family
