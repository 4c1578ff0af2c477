-- uses: pace_consistency_quadrants, tyre_degradation, race_vs_qualifying
SELECT
    season, driver, avg_normalized_pace, consistency_std_sec, avg_degradation_slope_sec_per_lap, race_minus_quali_delta
FROM pace_consistency_quadrants
JOIN race_vs_qualifying USING (season, driver)
LEFT JOIN tyre_degradation USING (season, driver)
