-- uses: driver_features
WITH filled (season, driver, p, c, d, s) AS (
    SELECT
        season, driver,
        coalesce(COLUMNS('_'), median(COLUMNS('_')) OVER (PARTITION BY season))
    FROM driver_features
)
SELECT
    season, driver,
    p AS avg_normalized_pace, c AS consistency_std_sec,
    d AS avg_degradation_slope_sec_per_lap, s AS race_minus_quali_delta,
    if(stddev_pop(p) OVER field > 1e-12, (p - avg(p) OVER field) / stddev_pop(p) OVER field, 0) AS z_pace,
    if(stddev_pop(c) OVER field > 1e-12, (c - avg(c) OVER field) / stddev_pop(c) OVER field, 0) AS z_consistency,
    if(stddev_pop(d) OVER field > 1e-12, (d - avg(d) OVER field) / stddev_pop(d) OVER field, 0) AS z_degradation,
    if(stddev_pop(s) OVER field > 1e-12, (s - avg(s) OVER field) / stddev_pop(s) OVER field, 0) AS z_session_delta
FROM filled
WINDOW field AS (PARTITION BY season)
