SELECT year, quarter, month, category, payment_type,
       count(*) AS n, sum(amount_brl) AS total, count(DISTINCT card_id) AS cards
FROM {{typed_debits}}
JOIN dw_dates USING (date_id)
JOIN dw_categories USING (category_id)
GROUP BY ROLLUP (year, quarter, month), CUBE (category, payment_type)
HAVING n > 0
