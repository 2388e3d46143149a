WITH families AS (
    SELECT family, list(units ORDER BY units) AS sorted, 999 * (count(*) - 1) / 1000 AS place
    FROM daily_sales
    GROUP BY family
)
SELECT family, below + (above - below) * (place - floor(place)) AS threshold
FROM (SELECT *, sorted[floor(place)::INT + 1] AS below, sorted[ceil(place)::INT + 1] AS above FROM families)
