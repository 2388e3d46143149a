-- uses: kpi_store
SELECT
    store_filter,
    row_number() OVER (PARTITION BY store_filter ORDER BY total_units DESC, store_nbr)::INT AS list_position,
    store_nbr, city, total_units
FROM (SELECT *, unnest(['all', 'type:' || store_type]) AS store_filter FROM kpi_store)
WHERE store_filter IS NOT NULL
QUALIFY list_position <= 10
