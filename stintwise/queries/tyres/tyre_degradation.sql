-- uses: stint_slopes
SELECT
    season, driver,
    round(avg(degradation_slope_sec_per_lap), 12) AS avg_degradation_slope_sec_per_lap,
    round(median(degradation_slope_sec_per_lap), 12) AS median_degradation_slope_sec_per_lap,
    count(*) AS stints_used_for_degradation,
    rank() OVER (PARTITION BY season ORDER BY avg_degradation_slope_sec_per_lap) AS tire_management_rank
FROM stint_slopes
GROUP BY season, driver
