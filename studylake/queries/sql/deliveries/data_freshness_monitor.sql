WITH dated AS (
    SELECT dataset, site_id,
        CASE WHEN try_cast(ingestion_date AS DATE)::VARCHAR = ingestion_date THEN ingestion_date::DATE END AS day
    FROM {bronze_records}
), spaced AS (
    SELECT *, 1 AS delivered, day - lag(day) OVER (PARTITION BY dataset, site_id ORDER BY day) AS gap,
        max(day) OVER (PARTITION BY dataset) AS newest
    FROM dated
), feeds AS (
    SELECT DISTINCT site_id, unnest(['subjects', 'visits', 'protocol_deviations']) AS dataset
    FROM sites WHERE site_id IS NOT NULL
)
SELECT site_id, dataset, count(delivered) AS records, count(DISTINCT day) AS batches, max(day) AS last_batch_date,
    (max(newest) - max(day))::INT AS days_silent, max(nullif(gap, 0))::INT AS longest_gap_days
FROM feeds LEFT JOIN spaced USING (site_id, dataset)
GROUP BY ALL
