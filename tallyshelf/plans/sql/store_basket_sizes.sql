-- uses: merged_sales
WITH store_days AS (
    SELECT store_nbr, transaction_count, sum(units) AS units, bool_and(units = 0) AS is_idle
    FROM merged_sales
    GROUP BY store_nbr, sale_date, transaction_count
)
SELECT
    store_nbr,
    count(*) AS store_days,
    coalesce(sum(transaction_count) FILTER (transaction_count > 0), 0)::BIGINT AS transactions,
    sum(units) FILTER (transaction_count > 0) / nullif(transactions, 0) AS units_per_transaction,
    avg(units / transaction_count) FILTER (transaction_count > 0) AS avg_daily_units_per_transaction,
    count(*) FILTER (transaction_count IS NULL) AS uncounted_days,
    count(*) FILTER (transaction_count IS NULL AND is_idle) AS uncounted_idle_days,
    coalesce(sum(units) FILTER (transaction_count IS NULL), 0) AS uncounted_units
FROM store_days
GROUP BY store_nbr
