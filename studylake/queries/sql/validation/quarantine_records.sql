SELECT dataset, unnest(broken) AS failure_rule,
    subject_id, site_id, study_id, consent_date::VARCHAR AS consent_date, subject_status, age_band, sex,
    visit_id, visit_name, scheduled_date::VARCHAR AS scheduled_date, actual_date::VARCHAR AS actual_date,
    completion_status, source_system,
    CASE is_late_arriving WHEN true THEN 'True' WHEN false THEN 'False' END AS is_late_arriving,
    result_id, test_code, collection_date::VARCHAR AS collection_date, lab_status,
    deviation_id, category, reported_date::VARCHAR AS reported_date, deviation_status,
    ingested_at_utc, source_file, ingestion_date, source_row
FROM (
    SELECT 'subjects' AS dataset, * FROM {checked_subjects}
    UNION ALL BY NAME SELECT 'visits' AS dataset, * FROM {checked_visits}
    UNION ALL BY NAME SELECT 'lab_results' AS dataset, * FROM {checked_lab_results}
    UNION ALL BY NAME SELECT 'protocol_deviations' AS dataset, * FROM {checked_protocol_deviations}
    UNION ALL BY NAME SELECT 'visits' AS dataset, ['duplicate_visit_id_superseded'] AS broken, *
        FROM {valid_visit_versions} WHERE valid_versions > 1
)
