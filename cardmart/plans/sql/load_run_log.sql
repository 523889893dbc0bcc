WITH lines AS (
    SELECT reason, amount_brl, source_file IN (SELECT source_file FROM dw_transactions) AS is_stored,
           bool_or(reason IS NULL) OVER (PARTITION BY source_file) AS gives_facts
    FROM {{checked_lines}}
), runs (run_no, mode) AS (
    VALUES (1, 'append'), (2, 'append'), (3, 'refresh')
), seen AS (
    SELECT run_no, reason, amount_brl,
           (run_no < 3 AND is_stored) OR (run_no = 2 AND gives_facts) AS is_skipped,
           reason IS NULL AND (run_no = 3 OR NOT is_stored) AS is_fact
    FROM runs, lines
)
SELECT run_no, mode, count(is_skipped) AS rows_read, count(*) FILTER (is_skipped) AS rows_skipped,
       count(reason) FILTER (NOT is_skipped) AS rows_rejected,
       count(*) FILTER (NOT is_skipped AND reason = 'date') AS invalid_dates,
       count(*) FILTER (NOT is_skipped AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (is_fact) + if(run_no < 3, (SELECT count(*) FROM dw_transactions), 0)
           AS fact_rows,
       coalesce(sum(amount_brl) FILTER (is_fact), 0)
           + if(run_no < 3, (SELECT coalesce(sum(amount_brl), 0) FROM dw_transactions), 0)
           AS fact_total
FROM runs
LEFT JOIN seen USING (run_no)
GROUP BY run_no, mode
