SELECT DISTINCT card_id, purchase_date,
       sum(amount_brl) OVER (PARTITION BY card_id, purchase_date) AS day_total,
       sum(amount_brl) OVER last_7 AS total_7d, sum(amount_brl) OVER last_30 AS total_30d,
       count(*) OVER last_30 AS n_30d, count(DISTINCT merchant_id) OVER last_30 AS merchants_30d
FROM {{dated_debits}}
WHERE card_id IS NOT NULL
WINDOW last_7 AS (PARTITION BY card_id ORDER BY purchase_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY card_id ORDER BY purchase_date RANGE INTERVAL 29 DAYS PRECEDING)
