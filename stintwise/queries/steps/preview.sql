-- uses: facts_without_nan
SELECT * FROM facts_without_nan ORDER BY season, row_id LIMIT 5
