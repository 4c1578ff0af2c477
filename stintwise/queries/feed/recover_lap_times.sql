-- uses: current_laps
SELECT
    season, round_number, session_type, driver, lap_number, record_id, time_us / 1e6 AS lap_time_sec,
    coalesce(sector1_us, first_us) / 1e6 AS sector1_sec,
    coalesce(sector2_us, second_us) / 1e6 AS sector2_sec,
    coalesce(sector3_us, third_us) / 1e6 AS sector3_sec,
    CASE WHEN lap_us IS NOT NULL THEN 'feed' WHEN summed_us IS NOT NULL THEN 'sectors'
        WHEN time_us IS NOT NULL THEN 'next_lap' ELSE 'missing' END AS lap_time_source,
    CASE WHEN sector1_us IS NULL AND first_us > 0 THEN 1 WHEN sector2_us IS NULL AND second_us > 0 THEN 2
        WHEN sector3_us IS NULL AND third_us > 0 THEN 3 END AS recovered_sector
FROM (
    SELECT
        l.*,
        l.sector1_us + l.sector2_us + l.sector3_us AS summed_us,
        coalesce(l.lap_us, summed_us, epoch_us(n.lap_start_ts) - epoch_us(l.lap_start_ts)) AS time_us,
        nullif(greatest(time_us - l.sector2_us - l.sector3_us, 0), 0) AS first_us,
        nullif(greatest(time_us - l.sector1_us - l.sector3_us, 0), 0) AS second_us,
        nullif(greatest(time_us - l.sector1_us - l.sector2_us, 0), 0) AS third_us
    FROM current_laps l
    LEFT JOIN current_laps n
        ON (n.season, n.round_number, n.session_type, n.driver) = (l.season, l.round_number, l.session_type, l.driver)
        AND n.lap_number = l.lap_number + 1 AND n.stint = l.stint AND n.lap_start_ts > l.lap_start_ts
)
