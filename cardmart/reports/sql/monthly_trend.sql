SELECT year, month, month_name, count(*) AS n, sum(amount_brl) AS total,
       sum(greatest(amount_brl, 0)) AS debits, sum(least(amount_brl, 0)) AS credits
FROM dw_transactions
JOIN dw_dates USING (date_id)
GROUP BY ALL
