-- uses: promo_economics
SELECT
    family, discount_depth_pct_sim, break_even_uplift_pct_sim, estimated_observational_uplift_pct,
    uplift_gap_vs_break_even_pct_points AS uplift_gap,
    uplift_gap > 0 AS cleared,
    gap_rank,
    count(*) OVER (PARTITION BY cleared) AS families_on_side,
    row_number() OVER (PARTITION BY cleared ORDER BY if(cleared, gap_rank, -gap_rank)) <= 5 AS is_shortlisted
FROM (
    SELECT *, row_number() OVER (ORDER BY uplift_gap_vs_break_even_pct_points DESC, family) AS gap_rank
    FROM promo_economics
    WHERE uplift_gap_vs_break_even_pct_points IS NOT NULL
)
