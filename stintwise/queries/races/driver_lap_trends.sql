-- uses: judged_feed
SELECT
    season, round_number, driver, point_no, lap_number, stint,
    CASE WHEN stint IS NOT NULL
        THEN row_number() OVER (PARTITION BY season, round_number, driver, stint ORDER BY point_no)::INTEGER
        END AS lap_in_stint,
    lap_us / 1e6 AS lap_time_sec
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY season, round_number, driver ORDER BY lap_number, record_id
        )::INTEGER AS point_no
    FROM judged_feed
    WHERE session_type = 'Race' AND round_number > 0 AND is_quick AND driver IS NOT NULL AND lap_number IS NOT NULL
)
