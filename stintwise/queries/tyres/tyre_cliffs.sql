-- uses: race_stint_laps
WITH sides AS (
    SELECT
        season, race_name, driver, stint, split, lap_in_stint < split AS is_before,
        count(*) AS laps,
        regr_slope(lap_time_sec, lap_in_stint) AS slope,
        regr_syy(lap_time_sec, lap_in_stint) - slope * regr_sxy(lap_time_sec, lap_in_stint) AS residual
    FROM (SELECT DISTINCT season, race_name, driver, stint, lap_in_stint AS split FROM race_stint_laps)
    JOIN race_stint_laps USING (season, race_name, driver, stint)
    GROUP BY season, race_name, driver, stint, split, is_before
    HAVING count(DISTINCT lap_in_stint) >= 3
)
SELECT
    season, race_name, driver, stint,
    sum(laps)::BIGINT AS stint_laps,
    split AS split_lap_in_stint,
    max(slope) FILTER (is_before) AS slope_before,
    max(slope) FILTER (NOT is_before) AS slope_after
FROM sides
GROUP BY season, race_name, driver, stint, split
HAVING count(*) = 2
QUALIFY row_number() OVER (PARTITION BY season, race_name, driver, stint ORDER BY round(sum(residual), 10), split) = 1
