-- uses: window_forecasts
SELECT
    window_start, model,
    count(*) AS scored_rows,
    sqrt(avg(pow(ln(1 + forecast) - ln(1 + greatest(units, 0)), 2))) AS rmsle
FROM (UNPIVOT window_forecasts ON naive, weekday4, ma28 INTO NAME model VALUE forecast)
GROUP BY window_start, model
