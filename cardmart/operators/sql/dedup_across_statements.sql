SELECT *
FROM {{clean_transactions}}
QUALIFY source_file = min(source_file) OVER (
    PARTITION BY purchase_date, holder, card_last4, category, merchant, installment_label,
                 amount_brl, amount_usd, fx_rate
)
