-- Every sales row with its store, oil price, transaction count and national holiday.
-- Here oil prices are only carried forward, and only as far as the oil series reaches.
-- The lookups that grow with the chain are grouped by their keys, so Spark leaves out those a query does not use.
WITH stores AS (
    SELECT
        store_nbr,
        any_value(city) AS city,
        any_value(province) AS province,
        any_value(store_type) AS store_type,
        any_value(store_cluster) AS store_cluster
    FROM store_master
    GROUP BY store_nbr
),
quotes AS (
    SELECT
        price_date,
        oil_price,
        coalesce(
            date_sub(lead(price_date) OVER (ORDER BY price_date), 1),
            (SELECT max(price_date) FROM oil_prices)
        ) AS valid_until
    FROM oil_prices
    WHERE oil_price IS NOT NULL
),
daily_oil AS (
    SELECT explode(sequence(price_date, valid_until)) AS sale_date, oil_price
    FROM quotes
),
transactions AS (
    SELECT sale_date, store_nbr, max(transaction_count) AS transaction_count
    FROM store_transactions
    GROUP BY sale_date, store_nbr
),
holidays AS (
    SELECT
        event_date,
        min(struct(description IS NULL, description, holiday_type IS NULL, holiday_type)) AS first_event
    FROM holiday_events
    WHERE locale = 'National' AND NOT transferred
    GROUP BY event_date
)
SELECT
    id,
    sale_date,
    store_nbr,
    family,
    units,
    onpromotion,
    city,
    province,
    store_type,
    store_cluster,
    oil_price,
    transaction_count,
    first_event.holiday_type,
    first_event.description AS holiday_description,
    event_date IS NOT NULL AS is_holiday
FROM daily_sales
LEFT JOIN transactions USING (sale_date, store_nbr)
LEFT JOIN stores USING (store_nbr)
LEFT JOIN daily_oil USING (sale_date)
LEFT JOIN holidays ON event_date = sale_date
