-- uses: complete_laps
SELECT l.*, e.round_number
FROM complete_laps l JOIN event_schedule e ON e.season = l.season AND e.event_name = l.race_name
WHERE e.round_number > 0
