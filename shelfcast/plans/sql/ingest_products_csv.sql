WITH $landing_lines,
split_lines AS (
    SELECT file_id, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda cell: nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
           ) AS cells
    FROM file_lines
    WHERE kind = 'products' AND line <> '' AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
),
fields AS (
    SELECT file_id, l.line_no,
           l.cells[list_position(h.cells, 'item_nbr')] AS item_text,
           l.cells[list_position(h.cells, 'family')] AS family,
           l.cells[list_position(h.cells, 'class')] AS class_text,
           lower(l.cells[list_position(h.cells, 'perishable')]) AS flag
    FROM split_lines l JOIN split_lines h USING (file_id)
    WHERE h.line_no = 1 AND l.line_no > 1 AND len(l.cells) = len(h.cells)
)
SELECT item_text::BIGINT AS item_nbr, family, class_text::SMALLINT AS class, flag IN ('1', 'true') AS perishable,
       file_id
FROM fields
WHERE regexp_full_match(item_text, '[0-9]{1,18}') AND regexp_full_match(class_text, '[0-9]{1,4}') IS NOT FALSE
  AND (flag IN ('1', '0', 'true', 'false')) IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY item_nbr ORDER BY file_id DESC, line_no DESC) = 1
