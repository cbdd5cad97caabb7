SELECT *, found_date <= DATE '1900-01-01' OR earliest_date > DATE '2025-05-05' AS implausible_date FROM (
    SELECT 'sites' AS dataset, site_id AS record_id, r.source_file, r.source_row,
        'activated_before_study_start' AS check_name, activation_date AS found_date, start_date AS earliest_date
    FROM {silver_sites} r JOIN {silver_studies} USING (study_id)
    UNION ALL
    SELECT 'subjects', subject_id, r.source_file, r.source_row,
        'consent_before_activation', consent_date, activation_date
    FROM {silver_subjects} r JOIN {silver_sites} USING (site_id)
    UNION ALL
    SELECT 'visits', visit_id, r.source_file, r.source_row, 'visit_before_consent', actual_date, consent_date
    FROM {silver_visits} r JOIN {silver_subjects} USING (subject_id)
    WHERE completion_status = 'completed'
    UNION ALL
    SELECT 'lab_results', result_id, r.source_file, r.source_row, 'sample_before_consent', collection_date, consent_date
    FROM {silver_lab_results} r JOIN {silver_subjects} USING (subject_id)
)
WHERE found_date < earliest_date
