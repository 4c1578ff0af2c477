-- The landed records with their numbers, flag and durations read; durations are in microseconds.
SELECT
    record_id, season, round_number, session_type, driver, team, compound, track_status,
    lap_time, sector1_time, sector2_time, sector3_time,
    numbers[1] AS lap_number, numbers[2] AS stint, numbers[3] AS race_position, flag AS is_accurate,
    micros[1] AS lap_us, micros[2] AS sector1_us, micros[3] AS sector2_us, micros[4] AS sector3_us,
    make_timestamp(epoch_us(lap_start_ts)) AS lap_start_ts,
    make_timestamp(epoch_us(sent_ts)) AS sent_ts,
    list_count(numbers) < list_count([f.lap_number, f.stint, f.race_position])
        OR (f.is_accurate IS NOT NULL AND flag IS NULL) AS is_bad
FROM (
    SELECT
        *,
        list_transform([lap_number, stint, race_position], lambda t:
            CASE WHEN regexp_full_match(t, '\d{1,9}(\.0)?') THEN t::DOUBLE::INTEGER END) AS numbers,
        list_transform([lap_time, sector1_time, sector2_time, sector3_time], lambda t:
            CASE WHEN regexp_full_match(t, '(\d{1,3} days? )?([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN epoch_us(t::INTERVAL) END) AS micros,
        CASE lower(is_accurate) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM landed_laps
) f
