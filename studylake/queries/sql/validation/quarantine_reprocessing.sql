-- Validates the delivered and the repaired tables, and compares the two.
WITH ids AS (
    SELECT 'site' AS kind, site_id AS id FROM sites UNION SELECT 'subject', subject_id FROM subjects
), named AS (
    SELECT 'subjects' AS dataset, source_file, source_row, 'site' AS kind, site_id AS reference FROM subjects
    UNION ALL SELECT 'visits', source_file, source_row, 'site', site_id FROM visits
    UNION ALL SELECT 'visits', source_file, source_row, 'subject', subject_id FROM visits
    UNION ALL SELECT 'lab_results', source_file, source_row, 'subject', subject_id FROM lab_results
    UNION ALL SELECT 'protocol_deviations', source_file, source_row, 'site', site_id FROM protocol_deviations
), alike AS (
    SELECT dataset, source_file, source_row, n.kind, min(id) AS id
    FROM named n JOIN ids i ON n.kind = i.kind AND lower(trim(reference, ' ')) = lower(trim(id, ' '))
    GROUP BY ALL
    HAVING count(*) = 1 AND NOT bool_or(id = reference)
), repairs AS MATERIALIZED (
    SELECT dataset, source_file, source_row,
        min(id) FILTER (kind = 'site') AS new_site, min(id) FILTER (kind = 'subject') AS new_subject
    FROM alike
    GROUP BY ALL
), mended AS MATERIALIZED (
    WITH subjects AS (
        SELECT t.* REPLACE (ifnull(new_site, site_id) AS site_id)
        FROM main.subjects t LEFT JOIN (FROM repairs WHERE dataset = 'subjects') USING (source_file, source_row)
    ), visits AS (
        SELECT t.* REPLACE (ifnull(new_site, site_id) AS site_id, ifnull(new_subject, subject_id) AS subject_id)
        FROM main.visits t LEFT JOIN (FROM repairs WHERE dataset = 'visits') USING (source_file, source_row)
    ), lab_results AS (
        SELECT t.* REPLACE (ifnull(new_subject, subject_id) AS subject_id)
        FROM main.lab_results t LEFT JOIN (FROM repairs WHERE dataset = 'lab_results') USING (source_file, source_row)
    ), protocol_deviations AS (
        SELECT t.* REPLACE (ifnull(new_site, site_id) AS site_id)
        FROM main.protocol_deviations t
        LEFT JOIN (FROM repairs WHERE dataset = 'protocol_deviations') USING (source_file, source_row)
    )
    SELECT * FROM {record_states}
)
SELECT dataset, o.record_id, source_file, source_row, new_site AS repaired_site_id, new_subject AS repaired_subject_id,
    o.state AS state_before, m.state AS state_after
FROM {record_states} o
JOIN mended m USING (dataset, source_file, source_row)
LEFT JOIN repairs USING (dataset, source_file, source_row)
WHERE o.state != m.state OR coalesce(new_site, new_subject) IS NOT NULL
