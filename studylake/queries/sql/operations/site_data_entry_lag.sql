WITH versions AS (
    SELECT *, CASE WHEN try_cast(ingestion_date AS DATE)::VARCHAR = ingestion_date
        THEN try_cast(ingestion_date AS DATE) END AS batch_date
    FROM {valid_visit_versions}
), first_reports AS (
    SELECT site_id,
        CASE WHEN batch_date > (SELECT min(batch_date) FROM versions) AND actual_date > DATE '1900-01-01'
            AND actual_date <= batch_date THEN batch_date - actual_date END AS days
    FROM versions
    WHERE completion_status = 'completed'
    QUALIFY visit_id IS NULL OR row_number() OVER (
        PARTITION BY visit_id ORDER BY ingested_at_utc, batch_date NULLS FIRST, source_file, source_row
    ) = 1
)
SELECT site_id, count(*) AS completed_visits, count(days) AS measured_visits,
    count(*) FILTER (days > 30) AS late_entries, max(days)::INT AS longest_lag_days,
    round(1000 * late_entries / nullif(measured_visits, 0)) / 10 AS late_entry_pct
FROM first_reports
GROUP BY site_id
