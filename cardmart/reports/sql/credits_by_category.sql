SELECT category, count(*) AS n, sum(amount_brl) AS total
FROM dw_transactions
JOIN dw_categories USING (category_id)
WHERE amount_brl < 0
GROUP BY ALL
