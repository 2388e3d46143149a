-- uses: commercial_monthly_mart, procurement_monthly_mart
WITH commercial AS (
    SELECT coalesce(sum(COLUMNS(* EXCLUDE (month_start, store_nbr, family, days))), 0)::DOUBLE
    FROM commercial_monthly_mart
),
procurement AS (SELECT coalesce(sum(COLUMNS('_sim$')), 0)::DOUBLE FROM procurement_monthly_mart),
totals(mart, measure, control_total) AS (
    SELECT 'commercial_monthly_mart', * FROM (UNPIVOT commercial ON COLUMNS(*))
    UNION ALL
    SELECT 'procurement_monthly_mart', * FROM (UNPIVOT procurement ON COLUMNS(*))
)
SELECT
    mart, measure,
    CASE
        WHEN measure IN ('observed_units', 'promo_days') THEN 'REAL'
        WHEN measure IN ('markdown_value_sim', 'gross_margin_sim') THEN 'DERIVED'
        ELSE 'SIMULATED'
    END AS provenance_tier,
    measure || if(provenance_tier = 'REAL', '', ' (simulated)') AS label,
    control_total
FROM totals
