WITH dates AS (SELECT date_id, min(date_id) OVER (PARTITION BY purchase_date) AS id FROM dw_dates),
cards AS (SELECT card_id, min(card_id) OVER (PARTITION BY holder, card_last4) AS id FROM dw_cards),
categories AS (
    SELECT category_id, min(category_id) OVER (PARTITION BY category) AS id FROM dw_categories
),
merchants AS (
    SELECT merchant_id, min(merchant_id) OVER (PARTITION BY merchant) AS id FROM dw_merchants
)
SELECT txn_id, coalesce(dates.id, f.date_id) AS date_id, coalesce(cards.id, f.card_id) AS card_id,
       coalesce(categories.id, f.category_id) AS category_id,
       coalesce(merchants.id, f.merchant_id) AS merchant_id,
       if(dates.id < f.date_id, 1, 0) + if(cards.id < f.card_id, 1, 0)
           + if(categories.id < f.category_id, 1, 0) + if(merchants.id < f.merchant_id, 1, 0)
           AS n_changed
FROM dw_transactions AS f
LEFT JOIN dates USING (date_id)
LEFT JOIN cards USING (card_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN merchants USING (merchant_id)
WHERE n_changed > 0
