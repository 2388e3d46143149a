-- uses: cleaned_sales
SELECT
    family, effect,
    count(*) FILTER (applies) AS rows_with,
    avg(units) FILTER (applies) AS avg_units_with,
    avg(units) FILTER (NOT applies) AS avg_units_without,
    100 * (avg_units_with / nullif(avg_units_without, 0) - 1) AS uplift_pct
FROM (
    SELECT
        family, units,
        unnest(['weekend', 'holiday', 'payday']) AS effect,
        unnest([is_weekend, is_holiday, is_payday]) AS applies
    FROM cleaned_sales
)
GROUP BY family, effect
