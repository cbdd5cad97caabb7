-- Repeats every record for each run from its landing on, and validates each run's records separately.
WITH landed AS {bronze_records},
runs AS (SELECT DISTINCT ingested_at_utc AS run_at FROM landed),
own_faults AS (
    SELECT dataset, source_file, source_row, 1 AS own_fault FROM {quarantine_records}
    WHERE failure_rule IN ('actual_date_outside_early_visit_window', 'invalid_lab_status')
), present AS (
    SELECT run_at, dataset, record_id, subject_id, ifnull(own_fault, 0) AS own_fault,
        (site_id IS NULL OR NOT bool_or(dataset = 'sites') OVER (PARTITION BY run_at, site_id))::INT AS no_site,
        (count(*) OVER (PARTITION BY run_at, dataset, record_id) > 1)::INT AS repeated
    FROM landed
    LEFT JOIN own_faults USING (dataset, source_file, source_row)
    JOIN runs ON ingested_at_utc <= run_at
), linked AS (
    SELECT *,
        (subject_id IS NULL OR NOT bool_or(dataset = 'subjects' AND no_site + repeated = 0) OVER same_subject)::INT
            AS no_subject
    FROM present
    WINDOW same_subject AS (PARTITION BY run_at, subject_id)
), per_id AS (
    SELECT run_at, dataset, count(*) AS records, sum(broken) AS violations, count(*) FILTER (broken = 0) AS passed
    FROM (
        SELECT *, CASE dataset
            WHEN 'subjects' THEN no_site + repeated
            WHEN 'visits' THEN no_site + no_subject + own_fault
            WHEN 'lab_results' THEN no_subject + own_fault
            WHEN 'protocol_deviations' THEN no_site
            ELSE 0 END AS broken
        FROM linked
    )
    GROUP BY run_at, dataset, record_id
    UNION ALL
    SELECT run_at, unnest(['studies', 'sites', 'subjects', 'visits', 'lab_results', 'protocol_deviations']), 0, 0, 0
    FROM runs
)
SELECT run_at, dataset, sum(records)::BIGINT AS bronze_records,
    sum(if(dataset IN ('studies', 'sites', 'visits'), least(passed, 1), passed))::BIGINT AS silver_records,
    sum(violations + if(dataset = 'visits' AND passed > 1, passed, 0))::BIGINT AS quarantine_rule_violations
FROM per_id
GROUP BY ALL
