SELECT DISTINCT ON (site_id) * FROM sites ORDER BY source_file, source_row
