WITH cards AS (
    SELECT card_id, max(max(purchase_date)) OVER () - max(purchase_date) AS recency_days,
           count(*) AS n, sum(amount_brl) AS total
    FROM {{dated_debits}}
    WHERE card_id IS NOT NULL
    GROUP BY card_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS m_score
FROM cards
