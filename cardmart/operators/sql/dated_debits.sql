SELECT *, date_trunc('month', purchase_date)::DATE AS month_start
FROM {{debits}}
JOIN dw_dates USING (date_id)
