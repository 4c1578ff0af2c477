-- uses: complete_laps
WITH centred AS (
    SELECT
        season, race_name, driver,
        lap_in_stint - avg(lap_in_stint) OVER same_driver AS w,
        lap_number - avg(lap_number) OVER same_driver AS f,
        lap_time_sec - avg(lap_time_sec) OVER same_driver AS t
    FROM complete_laps
    WHERE session_type = 'Race' AND race_name IS NOT NULL AND lap_number IS NOT NULL AND lap_in_stint IS NOT NULL
    WINDOW same_driver AS (PARTITION BY season, race_name, driver)
),
sums AS (
    SELECT
        season, race_name, count(*) AS laps, count(DISTINCT driver) AS drivers,
        sum(w * w) AS ww, sum(f * f) AS ff, sum(w * f) AS wf, sum(w * t) AS wt, sum(f * t) AS ft,
        CASE WHEN ww > 0 AND ff > 0 AND wf * wf <= 0.999999 * ww * ff THEN ww * ff - wf * wf END AS determinant
    FROM centred
    GROUP BY season, race_name
)
SELECT
    season, race_name, laps, drivers,
    (wt * ff - ft * wf) / determinant AS wear_sec_per_lap,
    (ft * ww - wt * wf) / determinant AS fuel_sec_per_lap
FROM sums
