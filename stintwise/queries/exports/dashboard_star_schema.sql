-- uses: facts_without_nan
SELECT
    row_id,
    if(driver IS NULL, 0, dense_rank() OVER (ORDER BY driver_first_season, driver)) AS driver_key,
    if(team IS NULL, 0, dense_rank() OVER (ORDER BY team_first_season, team)) AS team_key,
    if(race_name IS NULL, 0, dense_rank() OVER (ORDER BY event_season, race_name)) AS event_key,
    driver, driver_first_season, team, team_first_season,
    f.season, race_name, round_number, event_date, event_location, country,
    circuit, session_type, lap_number, lap_in_stint, compound, stint, lap_time_sec, normalized_pace,
    sector1_sec, sector2_sec, sector3_sec, race_position, track_status, track_type
FROM (
    SELECT
        *,
        if(driver IS NULL, NULL, min(season) OVER (PARTITION BY driver)) AS driver_first_season,
        if(team IS NULL, NULL, min(season) OVER (PARTITION BY team)) AS team_first_season,
        if(race_name IS NULL, NULL, season) AS event_season
    FROM facts_without_nan
) f
LEFT JOIN event_schedule e ON e.season = f.season AND e.event_name = f.race_name
