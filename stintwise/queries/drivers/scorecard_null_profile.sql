-- uses: null_profile
SELECT
    season,
    row_number() OVER (PARTITION BY season ORDER BY null_count DESC, column_name)::INTEGER AS place,
    column_name, null_count, report_rows
FROM null_profile
QUALIFY place <= 15
