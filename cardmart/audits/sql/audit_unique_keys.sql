WITH keys (table_name, key_kind, copies) AS (
    SELECT 'dw_dates', 'primary', count(*) FROM dw_dates GROUP BY date_id
    UNION ALL SELECT 'dw_cards', 'primary', count(*) FROM dw_cards GROUP BY card_id
    UNION ALL SELECT 'dw_categories', 'primary', count(*) FROM dw_categories GROUP BY category_id
    UNION ALL SELECT 'dw_merchants', 'primary', count(*) FROM dw_merchants GROUP BY merchant_id
    UNION ALL SELECT 'dw_transactions', 'primary', count(*) FROM dw_transactions GROUP BY txn_id
    UNION ALL SELECT 'dw_dates', 'natural', count(*) FROM dw_dates GROUP BY purchase_date
    UNION ALL SELECT 'dw_cards', 'natural', count(*) FROM dw_cards GROUP BY holder, card_last4
    UNION ALL SELECT 'dw_categories', 'natural', count(*) FROM dw_categories GROUP BY category
    UNION ALL SELECT 'dw_merchants', 'natural', count(*) FROM dw_merchants GROUP BY merchant
), checks AS (
    SELECT table_name, unnest(['primary', 'natural']) AS key_kind FROM {{audit_row_counts}}
    EXCEPT SELECT 'dw_transactions', 'natural'
)
SELECT table_name, key_kind, coalesce(sum(copies), 0) AS n_rows, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, n_rows - distinct_keys AS extra_rows,
       extra_rows = 0 AS passed
FROM checks
LEFT JOIN keys USING (table_name, key_kind)
GROUP BY table_name, key_kind
