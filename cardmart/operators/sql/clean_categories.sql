SELECT source_file, line_no, category_raw, category
FROM {{checked_lines}}
JOIN statement_lines USING (source_file, line_no)
