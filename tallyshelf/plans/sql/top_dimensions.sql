WITH members AS (
    SELECT list_name, keep, member, sum(units::DECIMAL(18, 3)) AS total
    FROM (
        SELECT
            unnest(['top15_families', 'top8_families', 'top10_cities', 'store_types']) AS list_name,
            unnest([15, 8, 10, NULL]) AS keep,
            unnest([family, family, city, store_type]) AS member,
            units
        FROM daily_sales
        LEFT JOIN store_master USING (store_nbr)
    )
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY list_name, member IS NULL ORDER BY total DESC, member) AS place,
        member IS NOT NULL AND place <= coalesce(keep, place) AS kept
    FROM members
)
SELECT
    list_name,
    if(kept, place, 0)::INT AS list_position,
    if(kept, ranked.member, NULL) AS member,
    sum(total)::DOUBLE AS total_units,
    100 * sum(total) / (SELECT nullif(sum(units::DECIMAL(18, 3)), 0) FROM daily_sales) AS share_pct
FROM ranked
GROUP BY 1, 2, 3
