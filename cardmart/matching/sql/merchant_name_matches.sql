-- One edit leaves a key of eight letters or more its first four or its last four.
WITH keys AS (
    SELECT name_key, count(*) AS n, unnest([left(name_key, 4), right(name_key, 4)]) AS block
    FROM {{merchant_name_keys}}
    WHERE length(name_key) >= 8
    GROUP BY name_key
)
SELECT DISTINCT a.name_key AS key_a, b.name_key AS key_b, a.n AS merchants_a, b.n AS merchants_b
FROM keys AS a
JOIN keys AS b USING (block)
WHERE a.name_key < b.name_key AND levenshtein(a.name_key, b.name_key) = 1
