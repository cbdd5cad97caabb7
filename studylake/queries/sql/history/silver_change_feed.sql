-- Validates twice, with and without the newest run, and compares the two results.
WITH landed AS {bronze_records},
newest AS (SELECT max(ingested_at_utc) AS run FROM landed),
earlier AS (SELECT * EXCLUDE (record_id) FROM landed WHERE ingested_at_utc < (FROM newest)),
state_after AS (SELECT dataset, record_id, source_file, source_row, ingested_at_utc FROM {silver_records}),
state_before AS (
    WITH studies AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'studies'),
    sites AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'sites'),
    subjects AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'subjects'),
    visits AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'visits'),
    lab_results AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'lab_results'),
    protocol_deviations AS (SELECT * EXCLUDE (dataset) FROM earlier WHERE dataset = 'protocol_deviations')
    SELECT dataset, record_id, source_file, source_row, ingested_at_utc FROM {silver_records}
)
SELECT * EXCLUDE (ingested_at_utc), if(ingested_at_utc = (FROM newest), 'added', 'released') AS change_type
FROM (FROM state_after EXCEPT FROM state_before)
UNION ALL
SELECT * EXCLUDE (ingested_at_utc), 'retracted' FROM (FROM state_before EXCEPT FROM state_after)
