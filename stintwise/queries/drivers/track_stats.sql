-- uses: complete_laps
SELECT
    season, driver, track_type,
    favg(normalized_pace) AS track_type_avg_norm_pace,
    stddev_samp(lap_time_sec) AS track_type_consistency_std_sec,
    count(*) AS track_type_laps
FROM complete_laps
GROUP BY ALL
