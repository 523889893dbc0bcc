SELECT row_number() OVER (ORDER BY source_file, line_no) AS txn_id, source_file, line_no
FROM {{clean_transactions}}
