-- uses: kpi_report
SELECT
    kpi,
    v AS kpi_value,
    CASE
        WHEN v IS NULL THEN 'unrated'
        WHEN kpi LIKE 'yoy%' THEN if(v > 15, 'green', if(v < 5, 'red', 'amber'))
        WHEN kpi = 'weekend_uplift_pct' THEN if(v BETWEEN 35 AND 45, 'green', if(v < 25, 'red', 'amber'))
        WHEN kpi = 'holiday_uplift_pct' THEN if(v > 25, 'unrated', if(v >= 15, 'green', if(v >= 10, 'amber', 'red')))
        ELSE if(v < 25, 'green', if(v > 35, 'red', 'amber'))
    END AS status
FROM kpi_report AS report(kpi, v)
WHERE kpi LIKE 'yoy%' OR kpi IN ('weekend_uplift_pct', 'holiday_uplift_pct', 'zero_rows_pct')
