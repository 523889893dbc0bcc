WITH priced AS (
    SELECT *, if(amount_usd > 0, 'USD', 'BRL') AS currency,
           if(amount_usd > 0, amount_usd, amount_brl) AS price
    FROM {{dated_debits}}
    WHERE installment_count = 1 AND card_id IS NOT NULL AND merchant_id IS NOT NULL
), runs AS (
    SELECT *,
           date_diff('month', DATE '2000-01-01', month_start) - dense_rank() OVER (
               PARTITION BY card_id, merchant_id, currency, price ORDER BY month_start
           ) AS run
    FROM priced
)
SELECT card_id, merchant_id, currency, price, min(month_start) AS first_month,
       max(month_start) AS last_month, count(DISTINCT month_start) AS months,
       count(*) AS n, sum(amount_brl) AS total
FROM runs
GROUP BY card_id, merchant_id, currency, price, run
HAVING months >= 3
