WITH months AS (
    SELECT study_id, planned_enrolment, date_trunc('month', consent_date)::DATE AS month_start, count(*) AS new_subjects
    FROM {silver_subjects} JOIN {gold_trial_enrolment} USING (study_id)
    WHERE subject_id IS NOT NULL AND consent_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.study_id, m.month_start, m.new_subjects, ifnull(p.new_subjects, 0) AS previous_month_subjects,
    (sum(m.new_subjects) OVER (PARTITION BY m.study_id ORDER BY m.month_start))::BIGINT AS cumulative_subjects,
    round(1000 * cumulative_subjects / nullif(m.planned_enrolment, 0)) / 10 AS cumulative_progress_pct
FROM months m
LEFT JOIN months p ON p.study_id = m.study_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
