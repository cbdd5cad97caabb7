-- Validates twice, with and without the newest run, and compares the two.
WITH newest AS MATERIALIZED (SELECT max(ingested_at_utc) FROM {bronze_records}),
old_rows AS MATERIALIZED (
    WITH studies AS (FROM main.studies WHERE ingested_at_utc < (FROM newest)),
    sites AS (FROM main.sites WHERE ingested_at_utc < (FROM newest)),
    subjects AS (FROM main.subjects WHERE ingested_at_utc < (FROM newest)),
    visits AS (FROM main.visits WHERE ingested_at_utc < (FROM newest)),
    lab_results AS (FROM main.lab_results WHERE ingested_at_utc < (FROM newest)),
    protocol_deviations AS (FROM main.protocol_deviations WHERE ingested_at_utc < (FROM newest))
    SELECT * FROM {silver_validation}
)
SELECT * EXCLUDE (if_alone), if(count(*) = 2, 'unchanged', min(if_alone)) AS merge_action
FROM (SELECT *, 'deleted' AS if_alone FROM old_rows UNION ALL SELECT *, 'inserted' FROM {silver_validation})
GROUP BY ALL
