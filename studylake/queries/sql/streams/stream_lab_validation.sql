SELECT unnest(if(len(broken) = 0, ['kept'], broken)) AS outcome, * EXCLUDE (broken, ingested_at_utc, ingestion_date)
FROM {checked_lab_results}
