WITH records AS (
    SELECT 'lab_results' AS dataset, result_id AS item_id, site_id, collection_date AS day,
        lab_status IN ('pending', 'missing') AS is_open, r.ingested_at_utc, r.source_file, r.source_row
    FROM {silver_lab_results} r JOIN {silver_subjects} USING (subject_id)
    UNION ALL
    SELECT 'protocol_deviations', deviation_id, site_id, reported_date,
        deviation_status IN ('open', 'under_review'), ingested_at_utc, source_file, source_row
    FROM {silver_protocol_deviations}
), latest AS (
    SELECT *, CASE WHEN day BETWEEN DATE '1900-01-02' AND DATE '2025-05-05'
        THEN (DATE '2025-05-05' - day)::INT END AS age
    FROM records
    QUALIFY item_id IS NULL OR row_number() OVER (
        PARTITION BY dataset, item_id ORDER BY ingested_at_utc DESC, source_file DESC, source_row DESC
    ) = 1
)
SELECT dataset, site_id, count(*) AS open_items, count(*) FILTER (age > 30) AS open_over_30_days,
    max(age) AS oldest_days, count(*) - count(age) AS undated_items
FROM latest
WHERE is_open
GROUP BY ALL
