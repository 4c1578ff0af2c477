-- uses: facts_without_nan
SELECT * REPLACE (
    nullif(race_name, '') AS race_name, nullif(circuit, '') AS circuit, nullif(session_type, '') AS session_type,
    nullif(driver, '') AS driver, nullif(team, '') AS team, nullif(compound, '') AS compound,
    nullif(track_status, '') AS track_status, nullif(track_type, '') AS track_type
)
FROM facts_without_nan
