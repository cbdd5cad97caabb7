SELECT * REPLACE (scheduled_date::VARCHAR AS scheduled_date, actual_date::VARCHAR AS actual_date) FROM {parse_dates}
