WITH current AS (
    SELECT * FROM {{latest_reissued_lines}}
    UNION ALL BY NAME
    SELECT *, 1 AS revision FROM statement_lines ANTI JOIN reissued_lines USING (source_file)
), cleaned AS (
    WITH statement_lines AS (SELECT * FROM current) SELECT * FROM {{clean_transactions}}
)
SELECT source_file, line_no, revision, cleaned.* EXCLUDE (source_file, line_no)
FROM cleaned
JOIN current USING (source_file, line_no)
