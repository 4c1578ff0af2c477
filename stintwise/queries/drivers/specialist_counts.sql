-- uses: track_type_profile
SELECT
    season,
    row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, specialist_track_type NULLS LAST)::INTEGER AS place,
    specialist_track_type,
    count(*) AS drivers
FROM track_type_profile
GROUP BY season, specialist_track_type
