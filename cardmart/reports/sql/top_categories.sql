SELECT category, count(*) AS n, sum(amount_brl) AS total, round(total * 100 / n) / 100 AS mean
FROM {{debits}}
JOIN dw_categories USING (category_id)
GROUP BY category
ORDER BY total DESC, category
LIMIT 10
