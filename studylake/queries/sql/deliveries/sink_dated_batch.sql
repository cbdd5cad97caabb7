WITH dated AS (
    SELECT *, CASE WHEN try_cast(ingestion_date AS DATE)::VARCHAR = ingestion_date THEN ingestion_date END AS day
    FROM visits
), delivered AS (
    SELECT * FROM dated
    QUALIFY day IS NULL OR day < max(day) OVER ()
        OR row_number() OVER (PARTITION BY day, visit_id ORDER BY source_file, source_row) = 1
)
SELECT ifnull(day, 'undated') AS ingestion_date, count(*) AS records, count(DISTINCT nullif(visit_id, '')) AS visit_ids,
    sum(length(concat(
        visit_id, subject_id, site_id, study_id, visit_name, scheduled_date, actual_date, completion_status,
        source_system, is_late_arriving
    )))::BIGINT AS text_length
FROM delivered
GROUP BY day
