WITH cells AS (
    FROM (SELECT 'dw_dates' AS table_name, date_id AS row_id, COLUMNS(*)::TEXT FROM dw_dates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'dw_cards' AS t, card_id AS id, COLUMNS(*)::TEXT FROM dw_cards)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'dw_categories' AS t, category_id AS id, COLUMNS(*)::TEXT FROM dw_categories)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'dw_merchants' AS t, merchant_id AS id, COLUMNS(*)::TEXT FROM dw_merchants)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'dw_transactions' AS t, txn_id AS id, COLUMNS(*)::TEXT FROM dw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
), limits (column_name, max_length) AS (
    VALUES ('day_name', 20), ('month_name', 20), ('holder', 100), ('card_last4', 4),
           ('category', 200), ('merchant', 200), ('installment_label', 20), ('source_file', 50)
)
SELECT table_name, row_id, column_name, if(cell IS NULL, 'not_null', 'max_length') AS rule,
       length(cell) AS text_length
FROM cells
LEFT JOIN limits USING (column_name)
WHERE length(cell) > max_length
   OR (cell IS NULL AND column_name NOT IN ('installment_no', 'installment_count'))
