SELECT study_id, site_id, sum(total_visits)::BIGINT AS total_visits, sum(overdue_visits)::BIGINT AS overdue_visits,
    sum(missed_visits)::BIGINT AS missed_visits
FROM {gold_visit_compliance}
GROUP BY ALL
