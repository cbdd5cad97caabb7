SELECT subject_id, visit_name, expected_date, first_scheduled_date, ifnull(recorded, 0) AS recorded_visits,
    CASE WHEN plan_step IS NULL THEN 'unplanned'
        WHEN recorded IS NULL AND expected_date < DATE '2025-05-05' THEN 'not_recorded'
        WHEN recorded > 1 THEN 'repeated'
        WHEN expected_date <> first_scheduled_date THEN 'rescheduled' END AS finding
FROM {expand_visit_schedule}
FULL JOIN (
    SELECT subject_id, visit_name, count(*) AS recorded, min(scheduled_date) AS first_scheduled_date
    FROM {silver_visits}
    GROUP BY ALL
) USING (subject_id, visit_name)
WHERE finding IS NOT NULL
