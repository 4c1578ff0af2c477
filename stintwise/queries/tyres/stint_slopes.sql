-- uses: race_stint_laps
SELECT
    season, race_name, driver, stint,
    regr_slope(lap_time_sec, lap_in_stint) AS degradation_slope_sec_per_lap,
    count(*) AS stint_laps
FROM race_stint_laps
GROUP BY ALL
HAVING count(*) >= 3 AND count(DISTINCT lap_in_stint) >= 2
