SELECT source_file, line_no, purchase_date, holder, card_last4, category, merchant,
       amount_brl, amount_usd, fx_rate, installment_label, installment_no, installment_count
FROM {{checked_lines}}
WHERE reason IS NULL
