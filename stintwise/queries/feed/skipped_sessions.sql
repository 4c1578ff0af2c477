-- uses: typed_feed
SELECT
    season, round_number, event_name AS race_name, session_type,
    CASE WHEN count(record_id) = 0 THEN 'missing' ELSE 'corrupt' END AS reason,
    count(record_id) AS landed_rows,
    count(*) FILTER (is_bad) AS bad_rows
FROM (SELECT *, unnest(['Race', 'Qualifying']) AS session_type FROM event_schedule WHERE round_number > 0)
LEFT JOIN typed_feed USING (season, round_number, session_type)
WHERE season IN (SELECT season FROM landed_laps)
GROUP BY ALL
HAVING landed_rows = 0 OR bad_rows > 0
