WITH rules AS (
    SELECT source_file,
           holder_text IS NULL AS holder_default,
           card_text IS NULL AS card_default,
           category IS DISTINCT FROM category_text AS category_default,
           merchant IS DISTINCT FROM trim(merchant_text, '"') AS merchant_default,
           installment_text IS NULL AS installment_default,
           installment_no IS NULL AS installment_unknown,
           brl_text NOT IN ('', '-') AND number[1] IS NULL AS brl_unparsable,
           usd_text NOT IN ('', '-') AND number[2] IS NULL AS usd_unparsable,
           rate_text NOT IN ('', '-') AND number[3] IS NULL AS rate_unparsable
    FROM {{checked_lines}}
    WHERE reason IS NULL
    -- A row of nulls keeps the nine rules in the result when no line is accepted.
    UNION ALL BY NAME SELECT NULL AS source_file
)
SELECT rule, count(*) FILTER (applies) AS n, count(DISTINCT source_file) FILTER (applies) AS files,
       n / greatest(count(source_file), 1) AS share
FROM rules UNPIVOT INCLUDE NULLS (applies FOR rule IN (COLUMNS(* EXCLUDE (source_file))))
GROUP BY rule
