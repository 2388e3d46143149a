SELECT family, coalesce(family_group, 'Other') AS family_group
FROM (SELECT family FROM daily_sales UNION SELECT family FROM forecast_horizon)
LEFT JOIN product_families USING (family)
