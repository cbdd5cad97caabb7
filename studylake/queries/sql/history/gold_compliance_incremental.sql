-- Builds the report twice, with and without the newest run, and compares the two.
WITH earlier AS (
    SELECT * FROM {bronze_records}
    WHERE dataset IN ('sites', 'subjects', 'visits')
    QUALIFY ingested_at_utc < max(ingested_at_utc) OVER ()
), old_report AS (
    WITH sites AS (SELECT * FROM earlier WHERE dataset = 'sites'),
    subjects AS (SELECT * FROM earlier WHERE dataset = 'subjects'),
    visits AS (SELECT * FROM earlier WHERE dataset = 'visits')
    SELECT * FROM {gold_visit_compliance}
)
SELECT coalesce(n.study_id, o.study_id) AS study_id, coalesce(n.site_id, o.site_id) AS site_id,
    coalesce(n.visit_name, o.visit_name) AS visit_name, n.* EXCLUDE (study_id, site_id, visit_name),
    CASE WHEN o.total_visits IS NULL THEN 'inserted' WHEN n.total_visits IS NULL THEN 'deleted'
        WHEN n IS DISTINCT FROM o THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM {gold_visit_compliance} n
FULL JOIN old_report o ON n.study_id IS NOT DISTINCT FROM o.study_id AND n.site_id = o.site_id
    AND n.visit_name IS NOT DISTINCT FROM o.visit_name
