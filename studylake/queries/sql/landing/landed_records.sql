-- The landed records of all six datasets side by side, without the time of the run.
SELECT dataset, source_file, source_row, ingestion_date,
    v['study_id'] AS study_id, v['study_name'] AS study_name, v['therapeutic_area'] AS therapeutic_area,
    v['phase'] AS phase, v['planned_enrolment'] AS planned_enrolment, v['start_date'] AS start_date,
    v['site_id'] AS site_id, v['country'] AS country, v['region'] AS region,
    v['target_enrolment'] AS target_enrolment, v['activation_date'] AS activation_date,
    v['site_status'] AS site_status,
    v['subject_id'] AS subject_id, v['consent_date'] AS consent_date, v['subject_status'] AS subject_status,
    v['age_band'] AS age_band, v['sex'] AS sex,
    v['visit_id'] AS visit_id, v['visit_name'] AS visit_name, v['scheduled_date'] AS scheduled_date,
    v['actual_date'] AS actual_date, v['completion_status'] AS completion_status,
    v['source_system'] AS source_system, v['is_late_arriving'] AS is_late_arriving,
    v['result_id'] AS result_id, v['test_code'] AS test_code, v['collection_date'] AS collection_date,
    v['lab_status'] AS lab_status,
    v['deviation_id'] AS deviation_id, v['category'] AS category, v['reported_date'] AS reported_date,
    v['deviation_status'] AS deviation_status
FROM (
    SELECT dataset, source_file, source_row, ingestion_date, map_from_entries(list((column_name, content))) AS v
    FROM {csv_values}
    GROUP BY ALL
)
