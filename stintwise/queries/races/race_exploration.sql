-- uses: single_session
SELECT round_number, driver, count(*) AS quick_laps, stddev_samp(lap_time_sec) AS consistency_std_sec
FROM single_session
WHERE driver IS NOT NULL
    AND lap_time_sec::DECIMAL(18, 6) < (SELECT min(lap_time_sec)::DECIMAL(18, 6) * 1.07 FROM single_session)
GROUP BY ALL
