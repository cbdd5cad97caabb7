SELECT s.study_id, s.site_id, country, subject_id, subject_status, count(v.source_row) AS total_visits,
    count(*) FILTER (completion_status = 'completed') AS completed_visits,
    count(*) FILTER (completion_status = 'missed') AS missed_visits,
    count(*) FILTER (completion_status = 'overdue') AS overdue_visits,
    max(actual_date) FILTER (completion_status = 'completed') AS last_attended_date,
    ifnull(labs, 0) AS total_labs, ifnull(outstanding, 0) AS outstanding_labs
FROM {silver_subjects} s
JOIN {silver_sites} USING (site_id)
LEFT JOIN {silver_visits} v USING (subject_id)
LEFT JOIN (
    SELECT subject_id, count(*) AS labs, count(*) FILTER (lab_status IN ('pending', 'missing')) AS outstanding
    FROM {silver_lab_results}
    GROUP BY ALL
) USING (subject_id)
GROUP BY ALL
