SELECT coalesce(left(due_date::TEXT, 7), 'other') AS batch, count(DISTINCT source_file) AS files,
       count(*) AS rows_read, count(*) FILTER (reason IS NULL) AS rows_loaded,
       coalesce(sum(amount_brl) FILTER (reason IS NULL), 0) AS total
FROM {{checked_lines}}
LEFT JOIN {{regular_statements}} USING (source_file)
GROUP BY batch
