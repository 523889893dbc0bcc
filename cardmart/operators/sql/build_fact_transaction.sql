SELECT * EXCLUDE (purchase_date, holder, card_last4, category, merchant)
FROM {{keyed_transactions}}
