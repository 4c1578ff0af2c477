-- uses: typed_feed
SELECT
    season, round_number, session_type,
    count(*) AS landed_rows,
    count(*) - count(DISTINCT record_id) AS redelivered_rows,
    count(DISTINCT record_id) FILTER (NOT identified) AS unidentified,
    count(DISTINCT record_id) FILTER (identified)
        - count(DISTINCT (driver, lap_number)) FILTER (identified) AS superseded,
    count(DISTINCT record_id) FILTER (lap_us IS NULL) AS untimed,
    count(DISTINCT record_id) FILTER (sector1_us + sector2_us + sector3_us <> lap_us) AS sector_mismatches,
    count(DISTINCT record_id)
        FILTER (epoch_us(sent_ts) > epoch_us(lap_start_ts) + lap_us + 600000000) AS late_records
FROM (SELECT *, driver IS NOT NULL AND lap_number IS NOT NULL AS identified FROM typed_feed)
GROUP BY ALL
