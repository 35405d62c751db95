WITH $delivered_lines
SELECT id_text::BIGINT AS id, date, store_nbr, item_nbr, coalesce(unit_sales, 0)::FLOAT AS unit_sales, onpromotion,
       file_id
FROM delivered_lines
WHERE kind = 'requests' AND fault IS NULL AND regexp_full_match(id_text, '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
