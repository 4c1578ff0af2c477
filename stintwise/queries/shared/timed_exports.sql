-- Both raw exports with their durations in seconds.
SELECT
    * EXCLUDE (secs),
    secs[1] AS lap_time_sec, secs[2] AS sector1_sec, secs[3] AS sector2_sec, secs[4] AS sector3_sec
FROM (
    SELECT *, list_transform([lap_time, sector1_time, sector2_time, sector3_time], lambda t:
        CASE WHEN regexp_full_match(t, '(\d{1,3} days? )?([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN epoch_us(t::INTERVAL) / 1e6 END) AS secs
    FROM (SELECT * FROM race_laps UNION ALL BY NAME SELECT * FROM quali_laps)
)
