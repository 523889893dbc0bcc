WITH totals AS (
    SELECT holder, category, count(*) AS n, sum(amount_brl) AS total
    FROM {{debits}}
    JOIN dw_cards USING (card_id)
    JOIN dw_categories USING (category_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY holder ORDER BY total DESC) AS ranking FROM totals
