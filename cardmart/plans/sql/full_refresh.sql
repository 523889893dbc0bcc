WITH loaded AS {{keyed_transactions}},
sizes (table_name, rows_before, max_id, total) AS (
    SELECT 'fact_transaction', (SELECT count(*) FROM dw_transactions), max(txn_id),
           coalesce(sum(amount_brl), 0)
    FROM loaded
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dw_dates), max(date_id), NULL FROM loaded
    UNION ALL SELECT 'dim_card', (SELECT count(*) FROM dw_cards), max(card_id), NULL FROM loaded
    UNION ALL
    SELECT 'dim_category', (SELECT count(*) FROM dw_categories), max(category_id), NULL FROM loaded
    UNION ALL
    SELECT 'dim_merchant', (SELECT count(*) FROM dw_merchants), max(merchant_id), NULL FROM loaded
)
SELECT table_name, rows_before, coalesce(max_id, 0) AS rows_after, max_id, total FROM sizes
