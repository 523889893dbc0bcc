SELECT holder, year, month, month_name, merchant, amount_usd, fx_rate, amount_brl
FROM dw_transactions
JOIN dw_dates USING (date_id)
JOIN dw_cards USING (card_id)
JOIN dw_merchants USING (merchant_id)
WHERE amount_usd > 0
