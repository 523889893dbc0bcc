WITH charges AS (
    SELECT source_file, purchase_date, holder, card_last4, category, merchant, installment_label,
           amount_brl, amount_usd, fx_rate,
           count(*) AS copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM {{clean_transactions}}
    GROUP BY ALL
)
SELECT *, (copies - 1) * amount_brl AS extra_amount FROM charges WHERE amount_brl > 0 AND copies > 1
