WITH merchants AS (
    SELECT merchant, sum(amount_brl) AS total
    FROM {{debits}}
    JOIN dw_merchants USING (merchant_id)
    GROUP BY merchant
), ranked AS (
    SELECT *, row_number() OVER w AS position, sum(total) OVER w AS running_total,
           sum(total) OVER () AS overall
    FROM merchants
    WINDOW w AS (ORDER BY total DESC, merchant)
)
SELECT * EXCLUDE (overall), running_total / overall AS running_share,
       CASE WHEN running_total - total < 0.80 * overall THEN 'A'
            WHEN running_total - total < 0.95 * overall THEN 'B' ELSE 'C' END AS tier
FROM ranked
