-- uses: distinct_records
SELECT
    record_id, season, round_number, session_type, driver, set_ts,
    lap_us / 1e6 AS lap_time_sec,
    (min(lap_us) OVER earlier - lap_us) / 1e6 AS gain_sec
FROM (SELECT *, lap_start_ts + to_microseconds(counting_us) AS set_ts FROM distinct_records)
WHERE set_ts IS NOT NULL
WINDOW earlier AS (
    PARTITION BY season, round_number, session_type ORDER BY set_ts, lap_us, record_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY gain_sec IS NULL OR gain_sec > 0
