SELECT study_id, site_id, dataset, source_file, ingestion_date, ingested_at_utc, count(*) AS records,
    min(source_row) AS first_source_row, max(source_row) AS last_source_row
FROM {silver_records} r
WHERE dataset = 'sites' OR EXISTS (FROM {silver_sites} s WHERE s.study_id = r.study_id AND s.site_id = r.site_id)
GROUP BY ALL
