WITH bills AS (
    SELECT account, due_date, bill,
           -lead(payments) OVER (PARTITION BY account ORDER BY due_date) AS paid
    FROM {{statement_balances}}
)
SELECT *, bill - paid AS shortfall,
       CASE
           WHEN paid IS NULL THEN 'open'
           WHEN bill <= 0 THEN 'nothing_due'
           WHEN paid = 0 THEN 'unpaid'
           WHEN paid < bill THEN 'partial'
           WHEN paid = bill THEN 'full'
           ELSE 'overpaid'
       END AS status
FROM bills
