-- uses: distinct_records
SELECT
    record_id, season, round_number, session_type, driver, lap_number, version_no, sent_ts AS valid_from, valid_to,
    team, lap_us / 1e6 AS lap_time_sec,
    sector1_us / 1e6 AS sector1_sec, sector2_us / 1e6 AS sector2_sec, sector3_us / 1e6 AS sector3_sec,
    compound, stint, race_position, track_status, is_accurate,
    CASE WHEN version_no > 1 THEN concat_ws(
        ',',
        if(team IS DISTINCT FROM earlier.team, 'team', NULL),
        if(lap_us IS DISTINCT FROM earlier.lap_us, 'lap_time_sec', NULL),
        if(sector1_us IS DISTINCT FROM earlier.sector1_us, 'sector1_sec', NULL),
        if(sector2_us IS DISTINCT FROM earlier.sector2_us, 'sector2_sec', NULL),
        if(sector3_us IS DISTINCT FROM earlier.sector3_us, 'sector3_sec', NULL),
        if(compound IS DISTINCT FROM earlier.compound, 'compound', NULL),
        if(stint IS DISTINCT FROM earlier.stint, 'stint', NULL),
        if(race_position IS DISTINCT FROM earlier.race_position, 'race_position', NULL),
        if(track_status IS DISTINCT FROM earlier.track_status, 'track_status', NULL),
        if(is_accurate IS DISTINCT FROM earlier.is_accurate, 'is_accurate', NULL)
    ) END AS changed_fields
FROM (
    SELECT
        *,
        row_number() OVER versions::INTEGER AS version_no,
        lead(sent_ts) OVER versions AS valid_to,
        lag(r) OVER versions AS earlier
    FROM distinct_records r
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    WINDOW versions AS (PARTITION BY season, round_number, session_type, driver, lap_number ORDER BY sent_ts, record_id)
)
