SELECT subject_id, site_id, study_id, plan_step, visit_name, consent_date + 28 * plan_step AS expected_date
FROM {silver_subjects}
JOIN (
    VALUES (0, 'Screening'), (1, 'Baseline'), (2, 'Week 4'), (3, 'Week 8'), (4, 'Week 12')
) AS steps (plan_step, visit_name)
    ON plan_step < CASE subject_status WHEN 'screen_failed' THEN 1 WHEN 'withdrawn' THEN 3 ELSE 5 END
