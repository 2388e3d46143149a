-- uses: frame_baselines
SELECT * FROM frame_baselines WHERE onpromotion > 0
