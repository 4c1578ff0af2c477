-- uses: distinct_records
SELECT
    season, driver, count(*) AS total_laps,
    favg(pace) AS avg_normalized_pace, stddev_samp(lap_us / 1e6) AS consistency_std_sec
FROM (
    SELECT *, lap_us / min(lap_us) OVER (PARTITION BY season, round_number, session_type) AS pace
    FROM distinct_records
    WHERE round_number > 0 AND session_type IN ('Race', 'Qualifying') AND counting_us IS NOT NULL
)
WHERE driver IS NOT NULL
GROUP BY ALL
