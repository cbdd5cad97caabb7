SELECT dataset, column_name, raw_value, count(*) AS records, count(DISTINCT source_file) AS source_files,
    min(source_file) AS first_source_file
FROM {bronze_values}
WHERE CASE
    WHEN column_name LIKE '%date' THEN try_cast(raw_value AS DATE)::VARCHAR IS DISTINCT FROM raw_value
    WHEN column_name LIKE '%enrolment' THEN try_cast(raw_value AS INT) IS NULL
    WHEN column_name = 'is_late_arriving' THEN lower(raw_value) NOT IN ('true', 'false')
END
GROUP BY ALL
