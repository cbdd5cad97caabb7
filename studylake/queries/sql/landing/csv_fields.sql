-- Every field of every record in the archived CSV files of the six datasets. The header is row 0.
-- A line continues a record when an odd number of quotes comes before it in its file.
WITH lines AS (
    SELECT *,
        coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER earlier, 0) % 2 = 1 AS continues
    FROM landing_lines
    WHERE regexp_full_match(source_file, 'raw/(studies|sites|subjects|visits|lab_results|protocol_deviations)/.*\.csv')
    WINDOW earlier AS (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS source_row
    FROM lines
    WHERE continues OR line_text NOT IN ('', chr(13))
), records AS (
    SELECT source_file, source_row,
        regexp_replace(string_agg(line_text, chr(10) ORDER BY line_no), '^\x{FEFF}|\r$', '', 'g') AS record
    FROM numbered
    GROUP BY source_file, source_row
), fields AS (
    SELECT source_file, source_row, unnest(parts) AS field, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts FROM records)
)
SELECT split_part(source_file, '/', 2) AS dataset, source_file, source_row, place,
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS content
FROM fields
