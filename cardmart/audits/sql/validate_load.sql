SELECT 'total' AS section, * FROM {{audit_totals}}
UNION ALL SELECT 'table', *, NULL FROM {{audit_row_counts}}
UNION ALL SELECT 'file', *, NULL FROM {{audit_rows_per_file}}
