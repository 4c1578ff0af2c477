-- uses: current_race_laps
SELECT
    season, round_number,
    CASE
        WHEN track_status LIKE '%5%' THEN 'red'
        WHEN track_status LIKE '%4%' THEN 'safety_car'
        WHEN track_status LIKE '%6%' OR track_status LIKE '%7%' THEN 'virtual_safety_car'
        WHEN track_status LIKE '%2%' THEN 'yellow'
        WHEN track_status = '1' THEN 'clear'
        ELSE 'unknown'
    END AS track_state,
    count(*) AS laps,
    laps / sum(laps) OVER same_race AS lap_share,
    median(lap_us) / 1e6 AS median_lap_sec,
    median(lap_us) / max(median(lap_us)) FILTER (track_state = 'clear') OVER same_race AS slowdown
FROM current_race_laps
WHERE lap_us > 0
GROUP BY season, round_number, track_state
WINDOW same_race AS (PARTITION BY season, round_number)
