SELECT store_nbr, min(sale_date) AS store_first_active_date FROM daily_sales WHERE units > 0 GROUP BY store_nbr
