SELECT row_number() OVER (ORDER BY merchant) AS merchant_id, merchant
FROM {{clean_transactions}}
GROUP BY merchant
