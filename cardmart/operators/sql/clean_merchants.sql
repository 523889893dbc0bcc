SELECT source_file, line_no, merchant_raw, merchant
FROM {{checked_lines}}
JOIN statement_lines USING (source_file, line_no)
