SELECT visit_id, scheduled_date, actual_date, completion_status,
    (completion_status = 'completed' AND actual_date - scheduled_date <= 3) IS TRUE AS on_time
FROM {silver_visits}
