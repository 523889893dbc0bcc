-- Halves and quarters of whole cents are exact as doubles.
WITH centred AS (
    SELECT txn_id, card_id, amount_brl, (amount_brl * 100)::BIGINT::DOUBLE AS cents,
           median(cents) OVER (PARTITION BY card_id) AS centre
    FROM {{debits}}
    WHERE card_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY card_id) >= 20
), spread AS (
    SELECT *, median(abs(cents - centre)) OVER (PARTITION BY card_id) AS mad FROM centred
)
SELECT txn_id, card_id, amount_brl, centre / 100 AS card_median, mad / 100 AS card_mad,
       (cents - centre) / mad AS score
FROM spread
WHERE mad > 0 AND cents - centre > 20 * mad
