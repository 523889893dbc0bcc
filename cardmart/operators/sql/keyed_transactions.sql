-- Every transaction with the five ids that a full load gives it.
SELECT row_number() OVER (ORDER BY source_file, line_no) AS txn_id,
       dense_rank() OVER (ORDER BY purchase_date) AS date_id,
       dense_rank() OVER (ORDER BY holder, card_last4) AS card_id,
       dense_rank() OVER (ORDER BY category) AS category_id,
       dense_rank() OVER (ORDER BY merchant) AS merchant_id,
       * EXCLUDE (source_file, line_no), source_file
FROM {{clean_transactions}}
