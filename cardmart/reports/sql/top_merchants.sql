SELECT merchant, count(*) AS n, sum(amount_brl) AS total, round(total * 100 / n) / 100 AS mean
FROM {{debits}}
JOIN dw_merchants USING (merchant_id)
GROUP BY merchant
ORDER BY total DESC, merchant
LIMIT 15
