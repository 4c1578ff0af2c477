-- uses: typed_feed
-- The typed records with what their session says about them.
SELECT
    *,
    min(lap_us) OVER same_session AS fastest_us,
    lap_us * 100 < min(lap_us) OVER same_session * 107 AS is_quick,
    bool_or(is_bad) OVER same_session AS in_bad_session
FROM typed_feed
WINDOW same_session AS (PARTITION BY season, round_number, session_type)
