WITH purchases AS (
    SELECT *,
           purchase_date - lag(purchase_date) OVER (PARTITION BY card_id ORDER BY purchase_date)
               AS pause
    FROM {{dated_debits}}
    WHERE amount_usd > 0 AND card_id IS NOT NULL
), episodes AS (
    SELECT *, sum(if(pause > 7, 1, 0)) OVER (PARTITION BY card_id ORDER BY purchase_date) AS episode
    FROM purchases
)
SELECT card_id, min(purchase_date) AS first_date, max(purchase_date) AS last_date, count(*) AS n,
       count(DISTINCT merchant_id) AS merchants, sum(amount_usd) AS usd, sum(amount_brl) AS total
FROM episodes
GROUP BY card_id, episode
