SELECT visit_id, source_file, source_row, scheduled_date - 3 AS window_opens, scheduled_date + 3 AS window_closes
FROM {cleaned_visits}
