WITH billed AS (
    SELECT txn_id AS debit_txn_id, max(due_date) OVER (PARTITION BY account) AS as_of,
           date_diff('month', due_date, as_of) AS age
    FROM dw_transactions
    JOIN {{regular_statements}} USING (source_file)
)
SELECT account, as_of, sum(amount) AS owed, sum(if(age = 0, amount, 0)) AS current,
       sum(if(age = 1, amount, 0)) AS one_month, sum(if(age = 2, amount, 0)) AS two_months,
       sum(if(age > 2, amount, 0)) AS older
FROM {{allocate_credits}}
JOIN billed USING (debit_txn_id)
WHERE credit_txn_id IS NULL
GROUP BY account, as_of
