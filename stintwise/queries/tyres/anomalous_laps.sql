-- uses: race_stint_laps
SELECT
    row_id, season, race_name, driver, stint, lap_time_sec, stint_median_sec, stint_mad_sec,
    0.6745 * (lap_time_sec - stint_median_sec) / stint_mad_sec AS score
FROM race_stint_laps
JOIN (
    SELECT
        season, race_name, driver, stint,
        median(lap_time_sec) AS stint_median_sec, mad(lap_time_sec) AS stint_mad_sec
    FROM race_stint_laps GROUP BY ALL HAVING count(*) >= 5
) USING (season, race_name, driver, stint)
WHERE stint_mad_sec > 0 AND abs(score) > 3.5
