-- uses: team_track_deltas
SELECT
    season, driver,
    weighted_avg(delta, if(track_type = 'High-Speed', laps, NULL)) AS delta_to_team_high_speed,
    weighted_avg(delta, if(track_type = 'Mixed', laps, NULL)) AS delta_to_team_mixed,
    weighted_avg(delta, if(track_type = 'Street', laps, NULL)) AS delta_to_team_street,
    weighted_avg(delta, if(track_type = 'Technical', laps, NULL)) AS delta_to_team_technical,
    avg(abs(delta)) AS avg_abs_track_type_team_delta
FROM (SELECT *, delta_to_team_by_track_type AS delta FROM team_track_deltas)
GROUP BY season, driver
