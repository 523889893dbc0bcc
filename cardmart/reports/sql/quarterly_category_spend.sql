SELECT year, quarter, category, count(*) AS n, sum(amount_brl) AS total
FROM {{dated_debits}}
JOIN dw_categories USING (category_id)
GROUP BY ALL
