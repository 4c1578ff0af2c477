-- uses: complete_laps
SELECT
    season, driver, team, track_type, laps, driver_track_avg_norm_pace, team_track_avg_norm_pace,
    driver_track_avg_norm_pace - team_track_avg_norm_pace AS delta_to_team_by_track_type
FROM (
    SELECT season, driver, team, track_type, count(*) AS laps, favg(normalized_pace) AS driver_track_avg_norm_pace
    FROM complete_laps GROUP BY ALL
)
JOIN (
    SELECT season, team, track_type, favg(normalized_pace) AS team_track_avg_norm_pace
    FROM complete_laps GROUP BY ALL
) USING (season, team, track_type)
