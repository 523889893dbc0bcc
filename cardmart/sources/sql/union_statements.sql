SELECT * FROM statement_lines
UNION ALL BY NAME
SELECT * FROM reissued_lines
