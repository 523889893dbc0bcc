-- DuckDB divides decimals as doubles. Dividing whole cents keeps a half cent exact.
SELECT holder, card_last4, count(*) AS n, sum(amount_brl) AS total,
       sum(greatest(amount_brl, 0)) AS debits, sum(least(amount_brl, 0)) AS credits,
       round(total * 100 / n) / 100 AS mean
FROM dw_transactions
JOIN dw_cards USING (card_id)
GROUP BY holder, card_last4
