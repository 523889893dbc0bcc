SELECT row_number() OVER (ORDER BY category) AS category_id, category
FROM {{clean_transactions}}
GROUP BY category
