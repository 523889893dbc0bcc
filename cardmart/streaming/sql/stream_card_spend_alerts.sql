WITH running AS (
    SELECT holder, card_last4, date_trunc('month', purchase_date)::DATE AS month_start,
           purchase_date,
           sum(amount_brl) OVER (
               PARTITION BY holder, card_last4, month_start ORDER BY purchase_date
           ) AS so_far
    FROM {{clean_transactions}}
    WHERE amount_brl > 0
)
SELECT holder, card_last4, month_start, min(purchase_date) AS crossed_on,
       min(so_far) AS total_at_crossing, max(so_far) AS month_total
FROM running
WHERE so_far > 5000
GROUP BY ALL
