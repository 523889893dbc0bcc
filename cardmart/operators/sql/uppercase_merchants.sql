-- DuckDB upper-cases one letter to one letter, so the sharp s is spelt out first.
WITH names AS (
    SELECT upper(replace(merchant, 'ß', 'ss')) AS name, count(DISTINCT merchant) AS spellings,
           count(*) AS n, sum(amount_brl) AS total
    FROM {{clean_transactions}}
    GROUP BY name
)
SELECT row_number() OVER (ORDER BY name) AS merchant_id, name AS merchant, spellings, n, total
FROM names
