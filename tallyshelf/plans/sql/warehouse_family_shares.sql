-- uses: kpi_category
SELECT family, total_units, share_pct, avg_units_per_row, category_rank FROM kpi_category
