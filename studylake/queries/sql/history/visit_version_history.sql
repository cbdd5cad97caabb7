-- A version is ever in force if it is preferred to every version of its own run and the runs before.
SELECT visit_id, row_number() OVER in_time AS version_no, ingested_at_utc AS valid_from,
    lead(ingested_at_utc) OVER in_time AS valid_to,
    subject_id, site_id, actual_date, completion_status, is_late_arriving, source_file, source_row
FROM (
    SELECT * FROM {valid_visit_versions}
    QUALIFY preference = min(preference) OVER (PARTITION BY visit_id ORDER BY ingested_at_utc)
)
WINDOW in_time AS (PARTITION BY visit_id ORDER BY ingested_at_utc)
