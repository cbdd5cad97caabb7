WITH chosen AS (
    SELECT row_number() OVER (ORDER BY source_file, source_row) AS batch_position,
        visit_id, subject_id, site_id, study_id, visit_name, scheduled_date,
        CASE WHEN try_cast(scheduled_date AS DATE)::VARCHAR = scheduled_date
            THEN (scheduled_date::DATE + 3)::VARCHAR END AS actual_date,
        completion_status, 'EDC_v2' AS source_system, 'True' AS is_late_arriving
    FROM visits
    WHERE completion_status = 'completed'
    QUALIFY batch_position <= 15
)
SELECT * FROM chosen
UNION ALL
SELECT * REPLACE ((SELECT count(*) + 1 FROM chosen) AS batch_position) FROM chosen WHERE chosen.batch_position = 1
