WITH RECURSIVE baskets AS (
    SELECT list(DISTINCT category) AS basket
    FROM {{dated_debits}}
    JOIN dw_categories USING (category_id)
    WHERE card_id IS NOT NULL AND category <> 'Não categorizado'
    GROUP BY card_id, month_start
), items AS (
    SELECT basket, unnest(basket) AS item FROM baskets
), frequent AS (
    SELECT []::VARCHAR[] AS members, count(*) AS n, count(*) AS n_all FROM baskets
    UNION ALL
    SELECT list_append(members, item), count(*), n_all
    FROM frequent
    JOIN items ON list_has_all(basket, members) AND (members = [] OR item > members[-1])
    GROUP BY members, item, n_all
    HAVING count(*) >= 5 AND count(*) * 50 >= n_all
)
SELECT array_to_string(members, ' | ') AS categories, len(members) AS n_categories, n AS baskets,
       n / n_all AS support
FROM frequent
WHERE len(members) > 0
