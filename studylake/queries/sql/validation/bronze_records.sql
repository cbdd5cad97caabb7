-- The records of all six landed tables side by side, each with its dataset and its own id.
SELECT 'studies' AS dataset, study_id AS record_id, * FROM studies
UNION ALL BY NAME SELECT 'sites' AS dataset, site_id AS record_id, * FROM sites
UNION ALL BY NAME SELECT 'subjects' AS dataset, subject_id AS record_id, * FROM subjects
UNION ALL BY NAME SELECT 'visits' AS dataset, visit_id AS record_id, * FROM visits
UNION ALL BY NAME SELECT 'lab_results' AS dataset, result_id AS record_id, * FROM lab_results
UNION ALL BY NAME SELECT 'protocol_deviations' AS dataset, deviation_id AS record_id, * FROM protocol_deviations
