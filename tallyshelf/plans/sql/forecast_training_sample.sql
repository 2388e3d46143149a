SELECT *
FROM daily_sales
WHERE sale_date <= (SELECT max(sale_date) - 16 FROM daily_sales)
QUALIFY row_number() OVER (ORDER BY md5('42|' || id), id) <= least(900000, 3 * count(*) OVER () // 10)
