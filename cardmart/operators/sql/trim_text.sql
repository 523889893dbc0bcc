WITH texts AS (
    SELECT source_file, line_no,
           list_transform(
               [date_raw, holder_raw, card_raw, category_raw, merchant_raw, installment_raw,
                usd_raw, rate_raw, brl_raw],
               lambda f: if(list_contains(markers, f), NULL,
                            regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
           ) AS t
    FROM (SELECT *, {{missing_markers}} AS markers FROM statement_lines)
)
SELECT source_file, line_no, t[1] AS date_text, t[2] AS holder_text, t[3] AS card_text,
       t[4] AS category_text, t[5] AS merchant_text, t[6] AS installment_text,
       t[7] AS usd_text, t[8] AS rate_text, t[9] AS brl_text
FROM texts
