-- uses: sales_feed_validation
SELECT DISTINCT ON (sale_date, store_nbr, family) *
FROM sales_feed_validation
WHERE status = 'ok'
ORDER BY received_at DESC, feed_id DESC
