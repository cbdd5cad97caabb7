SELECT site_id, date_trunc('week', reported_date)::DATE AS week_start, count(*) AS deviations,
    count(*) FILTER (deviation_status IN ('open', 'under_review')) AS unresolved_deviations
FROM {silver_protocol_deviations}
WHERE reported_date IS NOT NULL
GROUP BY ALL
