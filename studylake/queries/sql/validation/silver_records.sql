-- The records of all six Silver tables side by side, each with its dataset and its own id.
SELECT 'studies' AS dataset, study_id AS record_id, * FROM {silver_studies}
UNION ALL BY NAME SELECT 'sites' AS dataset, site_id AS record_id, * FROM {silver_sites}
UNION ALL BY NAME SELECT 'subjects' AS dataset, subject_id AS record_id, * FROM {silver_subjects}
UNION ALL BY NAME SELECT 'visits' AS dataset, visit_id AS record_id, * FROM {silver_visits}
UNION ALL BY NAME SELECT 'lab_results' AS dataset, result_id AS record_id, * FROM {silver_lab_results}
UNION ALL BY NAME SELECT 'protocol_deviations' AS dataset, deviation_id AS record_id, *
    FROM {silver_protocol_deviations}
