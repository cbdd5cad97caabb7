SELECT *, round(1000 * enrolled_subjects / nullif(planned_enrolment, 0)) / 10 + 0 AS enrolment_progress_pct
FROM {join_study_subjects}
