-- uses: complete_laps
SELECT
    season,
    grouping(team, session_type, track_type, compound)::INTEGER AS grouping_level,
    team, session_type, track_type, compound,
    count(*) AS laps,
    count(DISTINCT driver) AS drivers,
    favg(normalized_pace) AS avg_normalized_pace,
    stddev_samp(normalized_pace) AS std_normalized_pace
FROM complete_laps
GROUP BY season, CUBE (team, session_type, track_type, compound)
