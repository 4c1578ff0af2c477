-- uses: judged_lines
SELECT
    file_name, line_no, v[1] AS driver, v[2] AS team, v[3]::DOUBLE::INTEGER AS lap_number,
    secs[1] AS lap_time_sec, secs[2] AS sector1_sec, secs[3] AS sector2_sec, secs[4] AS sector3_sec,
    v[8] AS compound, v[9]::DOUBLE::INTEGER AS stint, v[10]::DOUBLE::INTEGER AS race_position,
    v[11] AS track_status, v[12]::BOOLEAN AS is_accurate, v[13]::DOUBLE::INTEGER AS season, v[14] AS race_name,
    v[15] AS circuit, v[16] AS event_location, v[17] AS country, v[18] AS session_type
FROM (
    SELECT *, list_transform(v[4:7], lambda t:
        CASE WHEN regexp_full_match(t, '(\d{1,3} days? )?([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN epoch_us(t::INTERVAL) / 1e6 END) AS secs
    FROM judged_lines
    WHERE outcome = 'loaded'
)
