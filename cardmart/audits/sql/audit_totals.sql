SELECT 'net' AS item, count(*) AS n, coalesce(sum(amount_brl), 0) AS amount FROM dw_transactions
UNION ALL
SELECT 'debits', count(*), coalesce(sum(amount_brl), 0) FROM dw_transactions WHERE amount_brl > 0
UNION ALL
SELECT 'credits', count(*), coalesce(sum(amount_brl), 0) FROM dw_transactions WHERE amount_brl < 0
