WITH kept AS {silver_records},
parent_sites AS (SELECT site_id, study_id AS site_study FROM kept WHERE dataset = 'sites'),
parent_subjects AS (
    SELECT subject_id, site_id AS subject_site, study_id AS subject_study FROM kept WHERE dataset = 'subjects'
), linked AS (
    SELECT * FROM kept LEFT JOIN parent_sites USING (site_id) LEFT JOIN parent_subjects USING (subject_id)
)
SELECT dataset, record_id, source_file, source_row, 'unknown_study' AS check_name, study_id AS found_id,
    NULL AS expected_id
FROM kept r
WHERE dataset = 'sites' AND NOT EXISTS (FROM studies p WHERE p.study_id = r.study_id)
UNION ALL
SELECT dataset, record_id, source_file, source_row, 'study_differs_from_site', study_id, site_study
FROM linked WHERE dataset IN ('subjects', 'visits', 'protocol_deviations') AND study_id IS DISTINCT FROM site_study
UNION ALL
SELECT dataset, record_id, source_file, source_row, 'site_differs_from_subject', site_id, subject_site
FROM linked WHERE dataset = 'visits' AND site_id IS DISTINCT FROM subject_site
UNION ALL
SELECT dataset, record_id, source_file, source_row, 'study_differs_from_subject', study_id, subject_study
FROM linked WHERE dataset = 'lab_results' AND study_id IS DISTINCT FROM subject_study
