SELECT row_number() OVER (ORDER BY holder, card_last4) AS card_id, holder, card_last4
FROM {{clean_transactions}}
GROUP BY holder, card_last4
