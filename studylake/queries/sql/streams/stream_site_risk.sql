-- Once everything has streamed in, the live report is the batch report.
SELECT * FROM {gold_site_operational_risk}
