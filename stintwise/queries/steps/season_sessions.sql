-- uses: typed_feed
SELECT
    season, round_number, session_type, event_name AS race_name,
    count(record_id) AS landed_rows,
    min(lap_us) / 1e6 AS fastest_sec,
    coalesce(NOT bool_or(is_bad), false) AS is_loaded
FROM (SELECT *, unnest(['Race', 'Qualifying']) AS session_type FROM event_schedule WHERE round_number > 0)
LEFT JOIN typed_feed USING (season, round_number, session_type)
WHERE season IN (SELECT season FROM landed_laps)
GROUP BY ALL
