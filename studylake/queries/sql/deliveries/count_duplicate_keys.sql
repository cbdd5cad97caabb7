SELECT dataset, source_file, count(*) AS records, count(DISTINCT [record_id]) AS distinct_ids,
    records - distinct_ids AS duplicate_rows
FROM {bronze_records}
GROUP BY dataset, source_file
