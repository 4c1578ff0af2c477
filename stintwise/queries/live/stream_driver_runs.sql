-- uses: distinct_records
WITH waits AS (
    SELECT
        *,
        lap_start_ts > INTERVAL 300 SECOND + lag(lap_start_ts) OVER (
            PARTITION BY season, round_number, session_type, driver ORDER BY lap_start_ts
        ) AS waited
    FROM distinct_records
    WHERE driver IS NOT NULL AND lap_start_ts IS NOT NULL
)
SELECT
    season, round_number, session_type, driver,
    min(lap_start_ts) AS first_lap_ts, max(lap_start_ts) AS last_lap_ts,
    count(*) AS laps, min(counting_us) / 1e6 AS best_lap_sec
FROM (
    SELECT
        *,
        count(*) FILTER (waited) OVER (
            PARTITION BY season, round_number, session_type, driver ORDER BY lap_start_ts
        ) AS run
    FROM waits
)
GROUP BY season, round_number, session_type, driver, run
