SELECT row_number() OVER (ORDER BY purchase_date) AS date_id, *
FROM (SELECT DISTINCT purchase_date FROM {{clean_transactions}})
JOIN (SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM {{calendar_parts}})
    USING (purchase_date)
JOIN (SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM {{calendar_names}})
    USING (purchase_date)
