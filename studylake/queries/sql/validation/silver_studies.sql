SELECT * REPLACE (CASE WHEN try_cast(start_date AS DATE)::VARCHAR = start_date THEN start_date::DATE END AS start_date)
FROM studies
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY source_file, source_row) = 1
