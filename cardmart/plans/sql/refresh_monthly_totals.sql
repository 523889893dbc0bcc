WITH together AS (
    SELECT purchase_date, category, amount_brl, true AS is_old
    FROM dw_transactions
    JOIN dw_dates USING (date_id)
    JOIN dw_categories USING (category_id)
    UNION ALL
    SELECT purchase_date, category, amount_brl, false
    FROM {{clean_transactions}} ANTI JOIN dw_transactions USING (source_file)
)
SELECT date_trunc('month', purchase_date)::DATE AS month_start, category,
       count(*) FILTER (is_old) AS n_before, sum(if(is_old, amount_brl, 0)) AS total_before,
       count(*) AS n_after, sum(amount_brl) AS total_after,
       CASE n_before WHEN 0 THEN 'new' WHEN n_after THEN 'unchanged' ELSE 'restated' END AS status
FROM together
GROUP BY month_start, category
