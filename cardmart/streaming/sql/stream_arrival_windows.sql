WITH windowed AS (
    SELECT received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, reason, amount_brl
    FROM {{checked_lines}}
    JOIN statement_lines USING (source_file, line_no)
)
SELECT window_start, count(*) AS n_lines, count(reason) AS n_rejected,
       n_rejected / n_lines AS reject_rate,
       coalesce(sum(amount_brl) FILTER (reason IS NULL), 0) AS total
FROM windowed
GROUP BY window_start
