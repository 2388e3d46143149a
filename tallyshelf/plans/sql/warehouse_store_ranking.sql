-- uses: kpi_store
SELECT store_nbr, city, province, store_type, total_units, avg_units_per_row, sales_rank FROM kpi_store
