SELECT source_file, line_no, date_id, card_id, category_id, merchant_id,
       amount_brl, amount_usd, fx_rate
FROM {{resolve_keys}}
JOIN {{clean_transactions}} USING (source_file, line_no)
WHERE resolved
