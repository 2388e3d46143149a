-- uses: family_sourcing
SELECT
    *,
    (SELECT count(*) FROM family_sourcing WHERE primary_supplier_id = s.supplier_id) AS families_primary,
    (SELECT count(*) FROM supplier_master o WHERE o.price_factor > s.price_factor AND o.late_rate < s.late_rate)
        AS dearer_but_more_punctual,
    price_factor BETWEEN 0.90 AND 1.10 AND late_rate BETWEEN 0.02 AND 0.40 AND in_full_rate BETWEEN 0.80 AND 0.99
        AND planned_lead_time_days BETWEEN 1 AND 30 AS terms_in_bounds
FROM supplier_master s
