SELECT dataset, raw_value, count(*) AS records, try_cast(raw_value AS INT) AS cleaned
FROM (
    SELECT 'studies' AS dataset, planned_enrolment AS raw_value FROM studies
    UNION ALL SELECT 'sites', target_enrolment FROM sites
)
GROUP BY dataset, raw_value
