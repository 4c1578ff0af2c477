-- uses: scheduled_laps
SELECT
    r.season, r.round_number, driver,
    count(*) FILTER (l.round_number = r.round_number) AS round_laps,
    count(*) AS total_laps,
    favg(normalized_pace) AS avg_normalized_pace,
    rank() OVER (PARTITION BY r.season, r.round_number ORDER BY round(avg_normalized_pace, 13)) AS pace_rank
FROM (SELECT DISTINCT season, round_number FROM scheduled_laps) r
JOIN scheduled_laps l ON l.season = r.season AND l.round_number <= r.round_number
GROUP BY r.season, r.round_number, driver
