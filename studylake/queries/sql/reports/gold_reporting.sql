-- Control totals of the four reports. A text column counts by its length.
WITH cells (report, column_name, content) AS (
    SELECT 'gold_trial_enrolment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_trial_enrolment})
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gold_visit_compliance', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_visit_compliance})
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gold_site_operational_risk', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_site_operational_risk})
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gold_data_quality_audit', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_data_quality_audit})
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT report, column_name, count(*) AS report_rows, count(nullif(content, '')) AS filled_values,
    ifnull(sum(
        CASE WHEN regexp_full_match(column_name, '.*_id|.*_name|therapeutic_area|phase|country|region|dataset')
            THEN length(content) ELSE content::DECIMAL(28, 1) END
    ), 0)::DOUBLE AS control_total
FROM cells
GROUP BY ALL
