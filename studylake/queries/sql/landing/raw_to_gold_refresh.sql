-- The site risk report, with the landed files standing in for the stored tables.
WITH landed AS (SELECT *, 'one run' AS ingested_at_utc FROM {landed_records}),
sites AS (SELECT * FROM landed WHERE dataset = 'sites'),
subjects AS (SELECT * FROM landed WHERE dataset = 'subjects'),
visits AS (SELECT * FROM landed WHERE dataset = 'visits'),
protocol_deviations AS (SELECT * FROM landed WHERE dataset = 'protocol_deviations')
SELECT * FROM {gold_site_operational_risk}
