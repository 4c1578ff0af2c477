-- uses: exported_laps
SELECT * FROM exported_laps WHERE session_type = 'Qualifying'
