-- uses: typed_feed
SELECT *
FROM typed_feed
WHERE driver IS NOT NULL AND lap_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, round_number, session_type, driver, lap_number ORDER BY sent_ts DESC, record_id DESC
) = 1
