WITH sequenced AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS breaks_so_far,
        max(actual_date) FILTER (completion_status = 'completed') OVER in_order AS last_attended_date
    FROM (SELECT *, ifnull(completion_status IN ('missed', 'overdue'), false) AS failed FROM {silver_visits})
    WINDOW in_order AS (PARTITION BY subject_id ORDER BY scheduled_date NULLS LAST, visit_id NULLS LAST)
)
SELECT visit_id, subject_id, v.site_id, visit_name, scheduled_date, completion_status, subject_status,
    (DATE '2025-05-05' - scheduled_date)::INT AS days_since_due,
    row_number() OVER (PARTITION BY subject_id, breaks_so_far ORDER BY scheduled_date NULLS LAST, visit_id NULLS LAST)
        AS failed_streak,
    last_attended_date
FROM sequenced v JOIN {silver_subjects} USING (subject_id)
WHERE failed
