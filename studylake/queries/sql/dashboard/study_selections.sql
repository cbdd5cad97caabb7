-- Each row of the enrolment report under every selection that it belongs to.
SELECT unnest(list_distinct(['All studies', study_name])) AS selection, * FROM {gold_trial_enrolment}
