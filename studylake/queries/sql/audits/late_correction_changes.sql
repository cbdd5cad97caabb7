WITH originals AS (
    SELECT * FROM {cleaned_visits} WHERE NOT is_late_arriving
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY source_file, source_row) = 1
), compared AS (
    SELECT visit_id,
        unnest([
            'subject_id', 'site_id', 'study_id', 'visit_name', 'scheduled_date', 'actual_date', 'completion_status'
        ]) AS field_name,
        unnest([
            o.subject_id, o.site_id, o.study_id, o.visit_name, o.scheduled_date::VARCHAR, o.actual_date::VARCHAR,
            o.completion_status
        ]) AS old_value,
        unnest([
            w.subject_id, w.site_id, w.study_id, w.visit_name, w.scheduled_date::VARCHAR, w.actual_date::VARCHAR,
            w.completion_status
        ]) AS new_value,
        o.source_file AS original_file, w.source_file AS correction_file, w.source_system
    FROM {silver_visits} w JOIN originals o USING (visit_id)
    WHERE w.is_late_arriving
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
