SELECT 'visits' AS dataset, is_late_arriving AS raw_value, count(*) AS records,
    coalesce(is_late_arriving ILIKE 'true', false) AS cleaned
FROM visits
GROUP BY is_late_arriving
