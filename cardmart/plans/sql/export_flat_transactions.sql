SELECT txn_id, coalesce(left(purchase_date::VARCHAR, 7), 'unknown') AS purchase_month,
       purchase_date, holder, card_last4, category, merchant, amount_brl, amount_usd, fx_rate,
       installment_label, installment_no, installment_count, source_file
FROM dw_transactions
LEFT JOIN dw_dates USING (date_id)
LEFT JOIN dw_cards USING (card_id)
LEFT JOIN dw_categories USING (category_id)
LEFT JOIN dw_merchants USING (merchant_id)
