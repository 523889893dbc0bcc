SELECT 'dw_dates' AS table_name, count(*) AS n FROM dw_dates
UNION ALL SELECT 'dw_cards', count(*) FROM dw_cards
UNION ALL SELECT 'dw_categories', count(*) FROM dw_categories
UNION ALL SELECT 'dw_merchants', count(*) FROM dw_merchants
UNION ALL SELECT 'dw_transactions', count(*) FROM dw_transactions
