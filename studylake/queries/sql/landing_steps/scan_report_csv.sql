-- Everything survives the export, except that empty text comes back as null.
SELECT nullif(COLUMNS(['study_id', 'study_name', 'therapeutic_area', 'phase']), ''),
    * EXCLUDE (study_id, study_name, therapeutic_area, phase)
FROM {gold_trial_enrolment}
