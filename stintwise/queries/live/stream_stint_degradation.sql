-- uses: distinct_records
SELECT
    season, round_number, driver, stint,
    count(*) AS stint_laps, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
    regr_slope(lap_us / 1e6, lap_number) AS slope_sec_per_lap
FROM distinct_records
WHERE session_type = 'Race' AND round_number > 0 AND is_accurate
    AND driver IS NOT NULL AND stint IS NOT NULL AND lap_number IS NOT NULL AND lap_us IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3 AND first_lap < last_lap
