-- uses: judged_feed
SELECT
    season, session_type, threshold_pct,
    count(*) AS timed_laps,
    count(*) FILTER (lap_us * 100 < fastest_us * threshold_pct) AS kept_laps,
    count(DISTINCT driver) FILTER (lap_us * 100 < fastest_us * threshold_pct) AS kept_drivers,
    avg(lap_us / fastest_us) FILTER (lap_us * 100 < fastest_us * threshold_pct) AS avg_pace
FROM (SELECT *, unnest([103, 105, 107, 110, 120]) AS threshold_pct FROM judged_feed)
WHERE round_number > 0 AND session_type IN ('Race', 'Qualifying') AND lap_us IS NOT NULL
GROUP BY ALL
