WITH added AS (
    SELECT *
    FROM {{clean_transactions}}
    JOIN {{resolve_keys}} USING (source_file, line_no)
    WHERE source_file NOT IN (SELECT source_file FROM dw_transactions)
), ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY source_file, line_no) AS new_txn,
           dense_rank() OVER (PARTITION BY date_id ORDER BY purchase_date) AS new_date,
           dense_rank() OVER (PARTITION BY card_id ORDER BY holder, card_last4) AS new_card,
           dense_rank() OVER (PARTITION BY category_id ORDER BY category) AS new_category,
           dense_rank() OVER (PARTITION BY merchant_id ORDER BY merchant) AS new_merchant
    FROM added
)
SELECT new_txn + (SELECT coalesce(max(txn_id), 0) FROM dw_transactions) AS txn_id,
       coalesce(date_id, new_date + (SELECT coalesce(max(date_id), 0) FROM dw_dates)) AS date_id,
       coalesce(card_id, new_card + (SELECT coalesce(max(card_id), 0) FROM dw_cards)) AS card_id,
       coalesce(
           category_id, new_category + (SELECT coalesce(max(category_id), 0) FROM dw_categories)
       ) AS category_id,
       coalesce(
           merchant_id, new_merchant + (SELECT coalesce(max(merchant_id), 0) FROM dw_merchants)
       ) AS merchant_id,
       purchase_date, holder, card_last4, category, merchant, amount_brl, amount_usd, fx_rate,
       installment_label, installment_no, installment_count, source_file
FROM ranked
