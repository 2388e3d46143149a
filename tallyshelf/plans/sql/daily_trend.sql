SELECT sale_date, sum(units) AS total_units, avg(sum(units)) OVER (ORDER BY sale_date ROWS 29 PRECEDING) AS rolling_30
FROM daily_sales
GROUP BY sale_date
