-- uses: current_laps
SELECT * FROM current_laps WHERE session_type = 'Race' AND round_number > 0
