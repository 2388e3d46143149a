-- uses: margin_bridge
SELECT year, sum(COLUMNS('_sim$')) FROM margin_bridge GROUP BY year
