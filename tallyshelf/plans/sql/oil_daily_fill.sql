-- uses: day_features
WITH quotes AS (SELECT * FROM oil_prices WHERE oil_price IS NOT NULL),
chosen AS (
    SELECT
        sale_date AS calendar_date,
        coalesce(
            (SELECT max(price_date) FROM quotes WHERE price_date <= sale_date),
            (SELECT min(price_date) FROM quotes)
        ) AS price_date
    FROM day_features
)
SELECT
    calendar_date, oil_price, price_date,
    CASE sign(price_date - calendar_date) WHEN 0 THEN 'observed' WHEN -1 THEN 'forward' WHEN 1 THEN 'backward'
        ELSE 'none' END AS fill_kind
FROM chosen
LEFT JOIN quotes USING (price_date)
