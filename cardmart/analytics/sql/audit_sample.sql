WITH running AS (
    SELECT txn_id, source_file, amount_brl, sum(amount_brl) OVER (ORDER BY txn_id) AS running_total
    FROM {{debits}}
)
SELECT *,
       (running_total * 100)::BIGINT // 1000000
           - ((running_total - amount_brl) * 100)::BIGINT // 1000000 AS hits
FROM running
WHERE hits > 0
