SELECT study_id, category, count(*) AS deviations,
    count(*) FILTER (deviation_status = 'open') AS open_deviations,
    count(*) FILTER (deviation_status = 'under_review') AS under_review_deviations,
    count(*) FILTER (deviation_status = 'closed') AS closed_deviations,
    count(DISTINCT site_id) AS reporting_sites,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY study_id) AS study_share_pct,
    min(reported_date) FILTER (deviation_status IN ('open', 'under_review')) AS oldest_unresolved_date
FROM {silver_protocol_deviations}
GROUP BY study_id, category
