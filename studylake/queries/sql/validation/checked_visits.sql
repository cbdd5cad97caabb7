-- Every landed version of a visit, cleaned, with the list of rules it breaks.
SELECT *,
    list_distinct([
        CASE WHEN NOT EXISTS (FROM {silver_subjects} p WHERE p.subject_id = r.subject_id) THEN 'unknown_subject_id' END,
        CASE WHEN NOT EXISTS (FROM sites p WHERE p.site_id = r.site_id) THEN 'unknown_site_id' END,
        CASE WHEN scheduled_date - actual_date > 3 THEN 'actual_date_outside_early_visit_window' END
    ]) AS broken
FROM {cleaned_visits} r
