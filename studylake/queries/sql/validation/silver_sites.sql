SELECT * FROM {cleaned_sites}
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY source_file, source_row) = 1
