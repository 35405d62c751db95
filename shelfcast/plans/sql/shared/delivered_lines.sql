$landing_lines,
fields AS (
    SELECT file_id, kind, line_no, string_split(line, ',') AS cells, string_split(first_line, ',') AS names,
           cells[list_position(names, 'id')] AS id_text,
           cells[list_position(names, 'date')] AS date_text,
           cells[list_position(names, 'store_nbr')] AS store_text,
           cells[list_position(names, 'item_nbr')] AS item_text,
           nullif(cells[list_position(names, 'unit_sales')], '') AS units_text,
           nullif(cells[list_position(names, 'onpromotion')], '') AS promotion_text
    FROM landing_lines
),
delivered_lines AS (
    SELECT *,
           CASE WHEN len(cells) <> len(names) THEN 'field_count'
                WHEN (length(date_text) = 10 AND try_cast(date_text AS DATE)::VARCHAR = date_text) IS NOT TRUE
                    THEN 'date'
                WHEN regexp_full_match(store_text, '[0-9]{1,18}') IS NOT TRUE THEN 'store_nbr'
                WHEN regexp_full_match(item_text, '[0-9]{1,18}') IS NOT TRUE THEN 'item_nbr'
                WHEN NOT regexp_full_match(units_text, '-?[0-9]{1,18}([.][0-9]+)?') THEN 'unit_sales'
                WHEN lower(promotion_text) NOT IN ('true', 'false') THEN 'onpromotion' END AS fault,
           CASE WHEN fault IS NULL THEN date_text::DATE END AS date,
           CASE WHEN fault IS NULL THEN store_text::BIGINT END AS store_nbr,
           CASE WHEN fault IS NULL THEN item_text::BIGINT END AS item_nbr,
           CASE WHEN fault IS NULL THEN units_text::FLOAT END AS unit_sales,
           CASE WHEN fault IS NULL THEN lower(promotion_text) = 'true' END AS onpromotion
    FROM fields
)
