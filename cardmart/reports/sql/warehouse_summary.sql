SELECT count(*) AS n, count(DISTINCT purchase_date) AS dates, count(DISTINCT card_id) AS cards,
       count(DISTINCT category_id) AS categories, count(DISTINCT merchant_id) AS merchants,
       sum(amount_brl) AS total, sum(greatest(amount_brl, 0)) AS debits,
       sum(least(amount_brl, 0)) AS credits, sum(amount_usd) AS total_usd,
       round(debits * 100 / nullif(count(*) FILTER (amount_brl > 0), 0)) / 100 AS mean_debit,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM dw_transactions
JOIN dw_dates USING (date_id)
JOIN dw_cards USING (card_id)
JOIN dw_categories USING (category_id)
JOIN dw_merchants USING (merchant_id)
