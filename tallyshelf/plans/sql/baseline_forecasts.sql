-- uses: window_forecasts
SELECT * EXCLUDE window_start FROM window_forecasts WHERE window_start = (SELECT max(sale_date) - 15 FROM daily_sales)
