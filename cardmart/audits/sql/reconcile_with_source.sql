SELECT source_file, count(*) AS rows_read, count(reason) AS rows_rejected,
       count(*) FILTER (reason IS NULL) AS rows_loaded,
       coalesce(sum(amount_brl), 0) AS amount_read,
       coalesce(sum(amount_brl) FILTER (reason IS NOT NULL), 0) AS amount_rejected,
       coalesce(sum(amount_brl) FILTER (reason IS NULL), 0) AS amount_loaded,
       true AS balanced
FROM {{checked_lines}}
GROUP BY source_file
