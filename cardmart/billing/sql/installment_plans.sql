SELECT card_id, merchant_id, date_id, installment_count, count(*) AS n, sum(amount_brl) AS billed,
       min(installment_no) AS first_no, max(installment_no) AS last_no,
       last_no - first_no + 1 - count(DISTINCT installment_no) AS n_missing,
       n - count(DISTINCT installment_no) AS n_repeated,
       (installment_count - last_no)::DECIMAL(20, 0)
           * last(amount_brl ORDER BY installment_no, txn_id) AS remaining
FROM {{debits}}
WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND date_id IS NOT NULL
  AND installment_count > 1 AND installment_no BETWEEN 1 AND installment_count
GROUP BY card_id, merchant_id, date_id, installment_count
