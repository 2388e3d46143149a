-- uses: priced_sales
WITH weeks AS (
    SELECT
        store_nbr, family,
        date_trunc('week', sale_date)::DATE AS week_start,
        sum(units::DECIMAL(18, 3))::DOUBLE AS units,
        avg(unit_cost_sim) AS standard_cost
    FROM priced_sales
    GROUP BY ALL
)
SELECT this.*, coalesce(sequel.units, 0) AS demand_next_week
FROM (FROM weeks QUALIFY week_start < max(week_start) OVER (PARTITION BY store_nbr, family)) this
LEFT JOIN weeks sequel
    ON sequel.store_nbr = this.store_nbr AND sequel.family = this.family AND sequel.week_start = this.week_start + 7
WHERE this.units > 0 OR sequel.units > 0
