-- The months and categories that are forecast, with what was billed and the baseline to beat.
WITH billed AS (
    SELECT category, due_month, amount_brl, max(due_month) OVER () AS latest,
           date_diff('month', due_month, latest) AS age
    FROM {{debits}}
    JOIN dw_categories USING (category_id)
    JOIN {{regular_statements}} USING (source_file)
), targets AS (
    SELECT category, (latest - to_months(unnest([0, 1, 2])))::DATE AS due_month,
           sum(if(age < 15, amount_brl, 0)) / 12 AS baseline
    FROM billed
    WHERE age >= 3
    GROUP BY category, latest
)
SELECT category, due_month AS month_start, coalesce(sum(amount_brl), 0) AS actual, baseline
FROM targets
LEFT JOIN billed USING (category, due_month)
GROUP BY ALL
