file_lines AS (
    SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no, lines[1] AS first_line
    FROM (SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM csv_files)
),
landing_lines AS (SELECT * FROM file_lines WHERE line_no > 1 AND line <> '')
