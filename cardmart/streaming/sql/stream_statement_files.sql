WITH statement_lines AS {{scan_statements}}
SELECT source_file, count(*) FILTER (defect IS NULL AND reason IS NULL) AS rows_loaded,
       count(defect) AS rows_unreadable, count(reason) AS rows_rejected,
       coalesce(sum(amount_brl) FILTER (reason IS NULL), 0) AS total
FROM {{data_lines}}
LEFT JOIN {{checked_lines}} USING (source_file, line_no)
GROUP BY source_file
