SELECT holder, year, month, month_name, count(*) AS n, sum(amount_brl) AS total
FROM dw_transactions
JOIN dw_cards USING (card_id)
JOIN dw_dates USING (date_id)
GROUP BY ALL
