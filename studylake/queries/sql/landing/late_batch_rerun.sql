WITH landed AS (SELECT *, 'one run' AS ingested_at_utc FROM {landed_records}),
late_files AS (SELECT source_file FROM {csv_fields} WHERE source_row = 0 AND content = 'is_late_arriving'),
sites AS (SELECT * FROM landed WHERE dataset = 'sites'),
subjects AS (SELECT * FROM landed WHERE dataset = 'subjects'),
first_run AS (
    WITH visits AS (SELECT * FROM landed ANTI JOIN late_files USING (source_file) WHERE dataset = 'visits')
    SELECT * FROM {gold_visit_compliance}
), second_run AS (
    WITH visits AS (SELECT * FROM landed WHERE dataset = 'visits')
    SELECT * FROM {gold_visit_compliance}
)
SELECT coalesce(a.study_id, b.study_id) AS study_id, coalesce(a.site_id, b.site_id) AS site_id,
    coalesce(a.visit_name, b.visit_name) AS visit_name,
    coalesce(a.total_visits, 0) AS total_before,
    coalesce(a.completed_visits, 0) AS completed_before,
    coalesce(a.on_time_completed_visits, 0) AS on_time_before,
    coalesce(a.missed_visits + a.overdue_visits, 0) AS noncompliant_before,
    coalesce(b.total_visits, 0) AS total_after,
    coalesce(b.completed_visits, 0) AS completed_after,
    coalesce(b.on_time_completed_visits, 0) AS on_time_after,
    coalesce(b.missed_visits + b.overdue_visits, 0) AS noncompliant_after
FROM first_run a
FULL JOIN second_run b ON a.study_id IS NOT DISTINCT FROM b.study_id AND a.site_id = b.site_id
    AND a.visit_name IS NOT DISTINCT FROM b.visit_name
