SELECT 'bronze_' || dataset AS table_name, 'bronze' AS layer, count(*) AS row_count,
    count(DISTINCT study_id) AS study_ids
FROM {bronze_records}
GROUP BY dataset
