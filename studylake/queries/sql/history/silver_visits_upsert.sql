WITH versions AS (
    SELECT *, ingested_at_utc = (SELECT max(ingested_at_utc) FROM visits) AS is_new FROM {valid_visit_versions}
)
SELECT * EXCLUDE (preference, valid_versions, is_new),
    CASE WHEN NOT is_new THEN 'unchanged' WHEN bool_and(is_new) OVER (PARTITION BY visit_id) THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM versions
QUALIFY preference = 1
