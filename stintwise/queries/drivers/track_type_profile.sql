-- uses: track_stats
SELECT
    season, driver,
    max(pace) FILTER (kind = 'High-Speed') AS avg_norm_pace_high_speed,
    max(pace) FILTER (kind = 'Mixed') AS avg_norm_pace_mixed,
    max(pace) FILTER (kind = 'Street') AS avg_norm_pace_street,
    max(pace) FILTER (kind = 'Technical') AS avg_norm_pace_technical,
    max(spread) FILTER (kind = 'High-Speed') AS consistency_std_high_speed,
    max(spread) FILTER (kind = 'Mixed') AS consistency_std_mixed,
    max(spread) FILTER (kind = 'Street') AS consistency_std_street,
    max(spread) FILTER (kind = 'Technical') AS consistency_std_technical,
    max(laps) FILTER (kind = 'High-Speed') AS laps_high_speed,
    max(laps) FILTER (kind = 'Mixed') AS laps_mixed,
    max(laps) FILTER (kind = 'Street') AS laps_street,
    max(laps) FILTER (kind = 'Technical') AS laps_technical,
    first(kind ORDER BY round(pace, 13), list_position(['Street', 'Technical', 'High-Speed', 'Mixed'], kind))
        FILTER (kind IN ('Street', 'Technical', 'High-Speed', 'Mixed')) AS specialist_track_type
FROM track_stats AS t (season, driver, kind, pace, spread, laps)
GROUP BY season, driver
