SELECT study_id, format('{:,}', enrolled_subjects) AS enrolled_label,
    ifnull(printf('%.1f%%', enrolment_progress_pct), 'N/A') AS progress_label
FROM {gold_trial_enrolment}
