WITH spans AS (
    SELECT account, due_date, txn_id, amount_brl, abs(amount_brl) AS size,
           sum(size) OVER (PARTITION BY account, sign(amount_brl) ORDER BY due_date, txn_id) AS upto
    FROM dw_transactions
    JOIN {{regular_statements}} USING (source_file)
), shared AS (
    SELECT account, d.txn_id AS debit_txn_id, c.txn_id AS credit_txn_id,
           least(d.upto, c.upto) - greatest(d.upto - d.size, c.upto - c.size) AS amount,
           c.due_date - d.due_date AS days
    FROM spans AS d
    JOIN spans AS c USING (account)
    WHERE d.amount_brl > 0 AND c.amount_brl < 0 AND amount > 0
), used AS (
    SELECT txn_id, sum(amount) AS used
    FROM (SELECT unnest([debit_txn_id, credit_txn_id]) AS txn_id, amount FROM shared)
    GROUP BY txn_id
)
SELECT * FROM shared
UNION ALL
SELECT account, if(amount_brl > 0, txn_id, NULL), if(amount_brl < 0, txn_id, NULL),
       size - coalesce(used, 0) AS rest, NULL
FROM spans
LEFT JOIN used USING (txn_id)
WHERE rest > 0
