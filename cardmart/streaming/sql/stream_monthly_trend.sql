SELECT year(purchase_date) AS year, month(purchase_date) AS month, count(*) AS n,
       sum(amount_brl) AS total, sum(greatest(amount_brl, 0)) AS debits,
       sum(least(amount_brl, 0)) AS credits
FROM {{clean_transactions}}
GROUP BY ALL
