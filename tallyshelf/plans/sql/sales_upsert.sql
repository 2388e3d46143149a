-- uses: winning_uploads
SELECT
    sale_date, store_nbr, family,
    coalesce(w.units, s.units) AS units,
    coalesce(w.onpromotion, s.onpromotion) AS onpromotion,
    id, feed_id,
    CASE
        WHEN id IS NULL THEN 'inserted'
        WHEN round(w.units, 3) <> round(s.units, 3) OR w.onpromotion <> s.onpromotion THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM daily_sales s
FULL JOIN winning_uploads w USING (sale_date, store_nbr, family)
