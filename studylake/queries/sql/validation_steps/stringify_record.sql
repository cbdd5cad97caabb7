SELECT dataset, failure_rule, visit_id, subject_id, site_id, study_id, visit_name, scheduled_date, actual_date,
    completion_status, source_system, is_late_arriving, ingested_at_utc, source_file, ingestion_date, source_row
FROM {union_quarantine}
WHERE dataset = 'visits'
