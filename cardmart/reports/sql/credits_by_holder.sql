SELECT holder, count(*) AS n, sum(amount_brl) AS total, min(amount_brl) AS largest_credit
FROM dw_transactions
JOIN dw_cards USING (card_id)
WHERE amount_brl < 0
GROUP BY ALL
