-- uses: driver_features
WITH features AS (
    SELECT
        season, driver,
        unnest([1, 2, 3, 4]) AS turn,
        unnest([
            'avg_normalized_pace', 'consistency_std_sec', 'avg_degradation_slope_sec_per_lap', 'race_minus_quali_delta'
        ]) AS feature,
        unnest([
            round(avg_normalized_pace, 13), round(consistency_std_sec, 12),
            round(avg_degradation_slope_sec_per_lap, 12), round(race_minus_quali_delta, 13)
        ]) AS x
    FROM driver_features
),
pairs AS (
    SELECT
        season, a.feature AS feature_a, b.feature AS feature_b,
        if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM features a JOIN features b USING (season, driver)
    WHERE a.turn < b.turn
),
ranked AS (
    SELECT
        *,
        (rank() OVER (same_pair ORDER BY x) + count(*) OVER (same_pair ORDER BY x)) / 2 AS rank_x,
        (rank() OVER (same_pair ORDER BY y) + count(*) OVER (same_pair ORDER BY y)) / 2 AS rank_y
    FROM pairs
    WINDOW same_pair AS (PARTITION BY season, feature_a, feature_b)
)
SELECT
    season, feature_a, feature_b, count(x) AS drivers,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END AS spearman
FROM ranked
GROUP BY ALL
