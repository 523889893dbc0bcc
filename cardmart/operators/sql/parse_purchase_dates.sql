SELECT source_file, line_no, date_raw, purchase_date
FROM {{checked_lines}}
JOIN statement_lines USING (source_file, line_no)
