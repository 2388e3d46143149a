-- uses: day_features
SELECT
    sale_date AS calendar_date, year, month, monthname(sale_date) AS month_name, day, day_of_week,
    dayname(sale_date) AS day_name, week_of_year, quarter, is_weekend, is_month_start, is_month_end, is_payday,
    sale_date IN (SELECT event_date FROM holiday_events WHERE locale = 'National' AND NOT transferred) AS is_holiday
FROM day_features
