WITH statements AS (
    SELECT account, due_month,
           lead(due_month) OVER (PARTITION BY account ORDER BY due_month) AS next
    FROM {{regular_statements}} SEMI JOIN statement_lines USING (source_file)
)
SELECT account, (due_month + INTERVAL 1 MONTH)::DATE AS first_missing,
       (next - INTERVAL 1 MONTH)::DATE AS last_missing,
       date_diff('month', due_month, next) - 1 AS months
FROM statements
WHERE months > 0
