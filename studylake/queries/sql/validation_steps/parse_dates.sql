SELECT v.* REPLACE (c.scheduled_date AS scheduled_date, c.actual_date AS actual_date)
FROM visits v JOIN {cleaned_visits} c USING (source_file, source_row)
