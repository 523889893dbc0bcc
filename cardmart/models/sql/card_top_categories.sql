-- The cards that are segmented, with their debits and largest category.
WITH spent AS (
    SELECT card_id, category, sum(amount_brl) AS amount
    FROM {{debits}}
    JOIN dw_categories USING (category_id)
    WHERE card_id IS NOT NULL
    GROUP BY ALL
)
SELECT card_id, sum(amount) AS total, first(category ORDER BY amount DESC, category) AS top_category
FROM spent
GROUP BY card_id
