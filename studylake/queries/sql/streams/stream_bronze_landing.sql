SELECT dataset, source_file, ingestion_date, count(DISTINCT source_row) AS records, count(content) AS filled_values,
    ifnull(sum(length(content)), 0)::BIGINT AS text_length
FROM {csv_values}
GROUP BY ALL
