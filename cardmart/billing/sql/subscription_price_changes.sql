WITH runs AS {{recurring_charges}}
SELECT card_id, merchant_id, currency, later.first_month AS month_start,
       earlier.price AS old_price, later.price AS new_price,
       (new_price - old_price) / old_price AS growth
FROM runs AS earlier
JOIN runs AS later USING (card_id, merchant_id, currency)
WHERE later.first_month = earlier.last_month + INTERVAL 1 MONTH
QUALIFY count(*) OVER (PARTITION BY card_id, merchant_id, currency, later.first_month) = 1
