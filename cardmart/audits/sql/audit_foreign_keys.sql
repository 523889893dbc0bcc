WITH broken (column_name, missing_id) AS (
    SELECT 'date_id', date_id, * FROM dw_transactions ANTI JOIN dw_dates USING (date_id)
    UNION ALL
    SELECT 'card_id', card_id, * FROM dw_transactions ANTI JOIN dw_cards USING (card_id)
    UNION ALL
    SELECT 'category_id', category_id, *
    FROM dw_transactions ANTI JOIN dw_categories USING (category_id)
    UNION ALL
    SELECT 'merchant_id', merchant_id, *
    FROM dw_transactions ANTI JOIN dw_merchants USING (merchant_id)
)
SELECT column_name, missing_id, count(*) AS n, sum(amount_brl) AS total, min(txn_id) AS first_txn_id
FROM broken
WHERE missing_id IS NOT NULL
GROUP BY ALL
