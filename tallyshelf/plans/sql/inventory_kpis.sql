-- uses: stock_figures
SELECT * EXCLUDE store_nbr FROM stock_figures WHERE store_nbr IS NULL
