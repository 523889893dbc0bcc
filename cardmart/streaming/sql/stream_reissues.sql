WITH statement_lines AS {{latest_reissued_lines}},
revisions AS (
    SELECT source_file, max(revision) AS revision, count(DISTINCT revision) AS revisions_seen
    FROM reissued_lines
    GROUP BY source_file
)
SELECT source_file, revision, revisions_seen, count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       coalesce(sum(amount_brl) FILTER (reason IS NULL), 0) AS total
FROM {{checked_lines}}
JOIN revisions USING (source_file)
GROUP BY ALL
