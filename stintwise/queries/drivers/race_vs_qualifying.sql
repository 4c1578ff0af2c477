-- uses: complete_laps
SELECT
    season, driver,
    favg(normalized_pace) FILTER (session_type = 'Qualifying') AS quali_avg_normalized_pace,
    favg(normalized_pace) FILTER (session_type = 'Race') AS race_avg_normalized_pace,
    race_avg_normalized_pace - quali_avg_normalized_pace AS race_minus_quali_delta,
    coalesce(race_minus_quali_delta < 0, false) AS sunday_overperformer
FROM complete_laps
GROUP BY season, driver
