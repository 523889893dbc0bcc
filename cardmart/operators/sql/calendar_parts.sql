SELECT source_file, line_no, purchase_date, day(purchase_date) AS day,
       month(purchase_date) AS month, quarter(purchase_date) AS quarter,
       year(purchase_date) AS year, isodow(purchase_date) - 1 AS weekday
FROM {{drop_invalid_dates}}
