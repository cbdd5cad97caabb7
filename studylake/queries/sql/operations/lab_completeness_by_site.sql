SELECT site_id, test_code, count(*) AS total_results,
    count(*) FILTER (lab_status = 'complete') AS complete_results,
    count(*) FILTER (lab_status = 'pending') AS pending_results,
    count(*) FILTER (lab_status = 'missing') AS missing_results,
    count(DISTINCT subject_id) AS subjects_tested,
    subjects_tested - count(DISTINCT subject_id) FILTER (lab_status = 'complete') AS subjects_without_complete,
    round(1000 * complete_results / total_results) / 10 AS completeness_pct
FROM {silver_lab_results} JOIN {silver_subjects} USING (subject_id)
GROUP BY site_id, test_code
