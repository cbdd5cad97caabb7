WITH fields AS {csv_fields}
SELECT f.dataset, f.source_file, f.source_row, h.content AS column_name, f.content AS raw_value
FROM fields f LEFT JOIN fields h ON h.source_file = f.source_file AND h.place = f.place AND h.source_row = 0
WHERE f.source_row > 0
