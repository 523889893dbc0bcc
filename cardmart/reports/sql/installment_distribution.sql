SELECT installment_count, installment_label, count(*) AS n, sum(amount_brl) AS total
FROM {{debits}}
WHERE installment_count IS NOT NULL
GROUP BY ALL
