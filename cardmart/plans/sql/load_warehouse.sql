WITH statement_lines AS {{scan_statements}}
SELECT * FROM {{keyed_transactions}}
