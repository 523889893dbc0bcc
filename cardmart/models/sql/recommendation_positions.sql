-- The positions to be filled for each card: ten, or as many lesser-known merchants as are left.
WITH visits AS (
    SELECT DISTINCT card_id, merchant_id
    FROM {{dated_debits}}
    WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND purchase_date <= DATE '2023-08-31'
), candidates AS (
    SELECT merchant_id FROM visits GROUP BY ALL ORDER BY count(*) DESC, merchant_id OFFSET 50
), cards AS (
    SELECT card_id, (SELECT count(*) FROM candidates) - count(candidates.merchant_id) AS unused
    FROM visits
    LEFT JOIN candidates USING (merchant_id)
    GROUP BY card_id
)
SELECT card_id, unnest(generate_series(1, least(unused, 10))) AS position FROM cards
