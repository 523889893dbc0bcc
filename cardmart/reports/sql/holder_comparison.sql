SELECT holder, count(*) AS n, sum(amount_brl) AS total, round(total * 100 / n) / 100 AS mean,
       min(amount_brl) AS min_amount, max(amount_brl) AS max_amount,
       count(DISTINCT card_last4) AS cards
FROM {{debits}}
JOIN dw_cards USING (card_id)
GROUP BY holder
