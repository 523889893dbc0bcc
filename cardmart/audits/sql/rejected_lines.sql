SELECT source_file, line_no, reason, COLUMNS('_raw$')
FROM {{checked_lines}}
JOIN statement_lines USING (source_file, line_no)
WHERE reason IS NOT NULL
