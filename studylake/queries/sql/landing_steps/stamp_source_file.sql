SELECT split_part(source_file, '/', 2) AS dataset, source_file, sum(strlen(line_text) + 1)::BIGINT AS bytes
FROM landing_lines
WHERE source_file LIKE 'raw/%.csv'
GROUP BY ALL
