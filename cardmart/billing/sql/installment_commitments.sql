WITH latest AS (
    SELECT *
    FROM {{clean_transactions}}
    JOIN {{regular_statements}} USING (source_file)
    QUALIFY due_month = max(due_month) OVER ()
)
SELECT account, (due_month + to_months(ahead::INTEGER))::DATE AS month_start,
       count(*) AS n, sum(amount_brl) AS total
FROM latest
JOIN generate_series(1, 12) AS months (ahead) ON ahead <= installment_count - installment_no
WHERE amount_brl > 0 AND installment_no >= 1
GROUP BY ALL
