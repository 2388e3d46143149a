-- uses: stock_figures
SELECT * EXCLUDE family FROM stock_figures WHERE family IS NULL
