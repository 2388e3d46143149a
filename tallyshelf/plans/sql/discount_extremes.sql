-- uses: break_even_grid
WITH cut AS (
    SELECT family, margin_rate_sim, break_even_volume_change_pct_sim, feasibility_flag
    FROM break_even_grid
    WHERE price_change_pct = -10
)
FROM (
    SELECT 'thinnest' AS margin_end, row_number() OVER (ORDER BY round(margin_rate_sim, 9), family)::INT AS list_position, *
    FROM cut
    UNION ALL
    SELECT 'widest', row_number() OVER (ORDER BY round(margin_rate_sim, 9) DESC, family)::INT, *
    FROM cut
)
WHERE list_position <= 3
