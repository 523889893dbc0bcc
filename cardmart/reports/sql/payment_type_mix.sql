SELECT payment_type, count(*) AS n, sum(amount_brl) AS total, round(total * 100 / n) / 100 AS mean
FROM {{typed_debits}}
GROUP BY payment_type
