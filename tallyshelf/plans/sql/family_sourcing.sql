WITH pools AS (
    SELECT sourcing_group, list(supplier_id ORDER BY supplier_id) AS ids, count(*) AS n
    FROM supplier_master
    GROUP BY sourcing_group
    HAVING n >= 2
)
SELECT family, sourcing_group, ids[i % n + 1] AS primary_supplier_id, ids[(i + 1) % n + 1] AS secondary_supplier_id
FROM (SELECT *, row_number() OVER (PARTITION BY sourcing_group ORDER BY family) - 1 AS i FROM product_families)
LEFT JOIN pools USING (sourcing_group)
