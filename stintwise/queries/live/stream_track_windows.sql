-- uses: distinct_records
SELECT
    season, round_number, session_type,
    time_bucket(INTERVAL 5 MINUTE, lap_start_ts) - to_minutes(minutes_back) AS window_start,
    count(*) AS laps,
    count(*) FILTER (regexp_matches(track_status, '[24567]')) AS flagged_laps,
    min(counting_us) / 1e6 AS fastest_sec,
    avg(counting_us) / 1e6 AS avg_lap_sec
FROM (SELECT *, unnest([0, 5]) AS minutes_back FROM distinct_records WHERE lap_start_ts IS NOT NULL)
GROUP BY ALL
