-- uses: typed_feed
SELECT DISTINCT *, CASE WHEN is_accurate AND lap_us > 0 THEN lap_us END AS counting_us FROM typed_feed
