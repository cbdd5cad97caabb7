-- The versions that break no rule, with their place in the order of preference and their number.
SELECT * EXCLUDE (broken),
    row_number() OVER (
        PARTITION BY visit_id ORDER BY is_late_arriving DESC, ingested_at_utc DESC, source_file, source_row
    ) AS preference,
    count(*) OVER (PARTITION BY visit_id) AS valid_versions
FROM {checked_visits}
WHERE len(broken) = 0
