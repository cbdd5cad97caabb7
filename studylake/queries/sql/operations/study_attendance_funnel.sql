WITH due AS (
    SELECT study_id, plan_step, visit_name,
        EXISTS (
            FROM {silver_visits} v
            WHERE v.subject_id = s.subject_id AND v.visit_name = steps.visit_name AND completion_status = 'completed'
        ) AS attended
    FROM {silver_subjects} s
    JOIN (
        VALUES (0, 'Screening'), (1, 'Baseline'), (2, 'Week 4'), (3, 'Week 8'), (4, 'Week 12')
    ) AS steps (plan_step, visit_name) ON plan_step = 0 OR subject_status IS DISTINCT FROM 'screen_failed'
    WHERE consent_date + 28 * plan_step < DATE '2025-05-05'
)
SELECT study_id, plan_step, visit_name, count(*) AS subjects_due, count(*) FILTER (attended) AS subjects_attended,
    round(1000 * subjects_attended / subjects_due) / 10 AS attendance_pct
FROM due
GROUP BY study_id, plan_step, visit_name
