WITH targets AS (
    SELECT *, (last_date - 15 - 16 * ((last_date - sale_date) // 16)::INT) AS window_start
    FROM (SELECT *, max(sale_date) OVER () AS last_date FROM daily_sales)
),
history AS (
    SELECT *
    FROM (SELECT DISTINCT store_nbr, family, window_start FROM targets)
    JOIN daily_sales USING (store_nbr, family)
    WHERE sale_date < window_start
),
levels AS (
    SELECT
        store_nbr, family, window_start,
        arg_max(units, sale_date) AS latest,
        avg(units) FILTER (sale_date >= window_start - 28) AS recent
    FROM history
    GROUP BY ALL
),
weekdays AS (
    SELECT
        store_nbr, family, window_start,
        isodow(sale_date) AS weekday,
        list_avg(arg_max(units, sale_date, 4)) AS alike
    FROM history
    GROUP BY ALL
)
SELECT
    id, sale_date, store_nbr, family, units,
    greatest(latest, 0) AS naive, greatest(alike, 0) AS weekday4, greatest(recent, 0) AS ma28, window_start
FROM (SELECT *, isodow(sale_date) AS weekday FROM targets)
LEFT JOIN levels USING (store_nbr, family, window_start)
LEFT JOIN weekdays USING (store_nbr, family, window_start, weekday)
