-- uses: revenue_figures
SELECT * EXCLUDE store_nbr FROM revenue_figures WHERE store_nbr IS NULL
