SELECT dataset, source_file, count(*) AS records,
    nullif(regexp_extract(source_file, '.*/ingestion_date=([^/]*)/', 1), '') AS ingestion_date
FROM {bronze_records}
GROUP BY dataset, source_file
