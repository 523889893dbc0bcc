SELECT * FROM {{parse_purchase_dates}} WHERE purchase_date IS NOT NULL
