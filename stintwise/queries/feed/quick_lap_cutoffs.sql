-- uses: judged_feed
SELECT
    season, round_number, session_type,
    count(lap_us) AS timed_laps,
    min(lap_us) / 1e6 AS fastest_sec,
    min(lap_us) * 107 / 100 / 1e6 AS cutoff_sec,
    count(*) FILTER (is_quick) AS quick_laps,
    count(DISTINCT driver) AS drivers,
    count(DISTINCT driver) - count(DISTINCT driver) FILTER (is_quick) AS drivers_without_quick_lap
FROM judged_feed
GROUP BY ALL
