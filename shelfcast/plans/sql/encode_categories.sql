WITH $features,
known AS (
    SELECT coalesce(list_sort(list(DISTINCT family)), []) AS families,
           coalesce(list_sort(list(DISTINCT type)), []) AS types,
           coalesce(list_sort(list(DISTINCT onpromotion)), []) AS promotions,
           coalesce(list_sort(list(DISTINCT perishable)), []) AS perishables
    FROM fit
)
SELECT item_nbr, store_nbr, date,
       (SELECT coalesce(list_position(families, family) - 1, len(families))::INT FROM known) AS family_code,
       (SELECT coalesce(list_position(types, type) - 1, len(types))::INT FROM known) AS type_code,
       (SELECT coalesce(list_position(promotions, onpromotion) - 1, len(promotions))::INT FROM known)
           AS onpromotion_code,
       (SELECT coalesce(list_position(perishables, perishable) - 1, len(perishables))::INT FROM known)
           AS perishable_code
FROM future
