-- The cards used in August 2023, and whether they were idle in October and November.
SELECT card_id, count(*) FILTER (month_start = DATE '2023-08-01') AS n_recent,
       NOT bool_or(month_start IN (DATE '2023-10-01', DATE '2023-11-01')) AS inactive
FROM {{dated_debits}}
WHERE card_id IS NOT NULL
GROUP BY card_id
HAVING n_recent > 0
