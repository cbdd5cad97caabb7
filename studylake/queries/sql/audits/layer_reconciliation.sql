WITH per_record AS (
    SELECT dataset, source_file, count(*) FILTER (outcome = 'kept') AS kept,
        count(*) FILTER (outcome NOT IN ('kept', 'duplicate_visit_id_superseded')) AS faults,
        count(*) FILTER (outcome <> 'kept') AS violations
    FROM {bronze_records} LEFT JOIN {silver_validation} USING (dataset, source_file, source_row)
    GROUP BY dataset, source_file, source_row
)
SELECT dataset, source_file, count(*) AS bronze_records, count(*) FILTER (kept > 0) AS kept_records,
    count(*) FILTER (faults > 0) AS rejected_records, count(*) FILTER (kept + faults = 0) AS dropped_repeats,
    sum(violations)::BIGINT AS rule_violations
FROM per_record
GROUP BY ALL
