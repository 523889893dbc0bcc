-- Refunds take turns. Each step notes how many of the group's debits have been claimed so far.
WITH RECURSIVE movements AS (
    SELECT txn_id, card_id, merchant_id, amount_brl, purchase_date,
           row_number() OVER (
               PARTITION BY card_id, merchant_id, amount_brl ORDER BY purchase_date, txn_id
           ) AS turn
    FROM dw_transactions
    JOIN dw_dates USING (date_id)
    JOIN dw_merchants USING (merchant_id)
    WHERE card_id IS NOT NULL AND merchant <> 'Pagamento Recebido'
), claims AS (
    SELECT DISTINCT NULL::BIGINT AS refund_txn_id, card_id, merchant_id, amount_brl,
           NULL::BIGINT AS debit_txn_id, NULL::BIGINT AS days, 0::BIGINT AS turn,
           0::BIGINT AS claimed
    FROM movements
    WHERE amount_brl < 0
    UNION ALL
    SELECT r.txn_id, r.card_id, r.merchant_id, r.amount_brl, d.txn_id,
           r.purchase_date - d.purchase_date, r.turn, coalesce(d.turn, c.claimed)
    FROM claims AS c
    JOIN movements AS r
      ON r.card_id = c.card_id AND r.merchant_id = c.merchant_id AND r.amount_brl = c.amount_brl
     AND r.turn = c.turn + 1
    LEFT JOIN movements AS d
      ON d.card_id = c.card_id AND d.merchant_id = c.merchant_id AND d.amount_brl = -c.amount_brl
     AND d.turn = c.claimed + 1 AND d.purchase_date <= r.purchase_date
)
SELECT * EXCLUDE (turn, claimed) FROM claims WHERE turn > 0
