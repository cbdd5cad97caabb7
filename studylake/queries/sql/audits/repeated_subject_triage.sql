SELECT subject_id, count(*) AS copies,
    concat_ws(', ',
        CASE WHEN count(DISTINCT [site_id]) > 1 THEN 'site_id' END,
        CASE WHEN count(DISTINCT [study_id]) > 1 THEN 'study_id' END,
        CASE WHEN count(DISTINCT [consent_date]) > 1 THEN 'consent_date' END,
        CASE WHEN count(DISTINCT [subject_status]) > 1 THEN 'subject_status' END,
        CASE WHEN count(DISTINCT [age_band]) > 1 THEN 'age_band' END,
        CASE WHEN count(DISTINCT [sex]) > 1 THEN 'sex' END
    ) AS conflicting_fields,
    max(source_file) AS last_source_file,
    (SELECT count(*) FROM visits c WHERE c.subject_id = s.subject_id) AS visit_records_lost,
    (SELECT count(*) FROM lab_results c WHERE c.subject_id = s.subject_id) AS lab_records_lost
FROM {checked_subjects} s
WHERE subject_id IS NOT NULL
GROUP BY subject_id
HAVING copies > 1
