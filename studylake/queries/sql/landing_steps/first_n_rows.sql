SELECT row_number() OVER (ORDER BY source_file, source_row) AS arrival_position, *
FROM visits
WHERE completion_status = 'completed'
QUALIFY arrival_position <= 15
