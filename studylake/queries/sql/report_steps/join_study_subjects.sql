SELECT study_id, study_name, therapeutic_area, phase, try_cast(planned_enrolment AS INT) AS planned_enrolment,
    coalesce(COLUMNS('_subjects$'), 0)
FROM {silver_studies} LEFT JOIN {study_status_counts} USING (study_id)
