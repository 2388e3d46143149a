-- uses: winning_uploads
SELECT
    store_nbr, sale_date,
    count(*) AS families,
    sum(units::DECIMAL(18, 3))::DOUBLE AS total_units,
    count(*) FILTER (onpromotion > 0) AS promoted_families,
    max(received_at) AS last_received_at
FROM winning_uploads
GROUP BY store_nbr, sale_date
