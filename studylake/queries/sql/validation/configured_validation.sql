WITH profiles (profile, early_days, lab_statuses) AS (
    VALUES ('strict', 1, ['complete']),
        ('default', 3, ['complete', 'pending', 'missing']),
        ('lenient', 7, ['complete', 'completed', 'pending', 'missing'])
), versions AS (
    SELECT profile, visit_id,
        list_intersect(broken, ['unknown_subject_id', 'unknown_site_id'])
            || if(scheduled_date - actual_date > early_days, ['actual_date_outside_early_visit_window'], []) AS failed
    FROM {checked_visits}, profiles
), labs AS (
    SELECT profile,
        list_intersect(broken, ['unknown_subject_id'])
            || if(list_contains(lab_statuses, lab_status), [], ['invalid_lab_status']) AS failed
    FROM {checked_lab_results}, profiles
), outcomes (profile, dataset, outcome) AS (
    SELECT profile, 'visits', unnest(failed) FROM versions
    UNION ALL SELECT profile, 'visits', 'kept' FROM versions WHERE len(failed) = 0 GROUP BY profile, visit_id
    UNION ALL SELECT profile, 'visits', 'duplicate_visit_id_superseded' FROM versions WHERE len(failed) = 0
        QUALIFY count(*) OVER (PARTITION BY profile, visit_id) > 1
    UNION ALL SELECT profile, 'lab_results', unnest(if(len(failed) = 0, ['kept'], failed)) FROM labs
)
SELECT *, count(*) AS records FROM outcomes GROUP BY ALL
