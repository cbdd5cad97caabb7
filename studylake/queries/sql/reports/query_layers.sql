SELECT table_name, split_part(table_name, '_', 1) AS layer, count(*) AS row_count,
    CASE WHEN table_name <> 'gold_data_quality_audit' THEN count(DISTINCT study_id) END AS study_ids
FROM (
    SELECT 'bronze_' || dataset AS table_name, study_id FROM {bronze_records}
    UNION ALL SELECT 'silver_' || dataset, study_id FROM {silver_records}
    UNION ALL SELECT 'quarantine_records', study_id FROM {quarantine_records}
    UNION ALL SELECT 'gold_trial_enrolment', study_id FROM {gold_trial_enrolment}
    UNION ALL SELECT 'gold_visit_compliance', study_id FROM {gold_visit_compliance}
    UNION ALL SELECT 'gold_site_operational_risk', study_id FROM {gold_site_operational_risk}
    UNION ALL SELECT 'gold_data_quality_audit', NULL FROM {gold_data_quality_audit}
)
GROUP BY table_name
