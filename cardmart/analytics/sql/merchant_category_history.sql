WITH monthly AS (
    SELECT merchant_id, month_start, category
    FROM {{dated_debits}}
    JOIN dw_categories USING (category_id)
    WHERE merchant_id IS NOT NULL AND category <> 'Não categorizado'
    GROUP BY merchant_id, month_start, category
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id, month_start ORDER BY count(*) DESC, category
    ) = 1
), changes AS (
    SELECT *
    FROM monthly
    QUALIFY category IS DISTINCT FROM
            lag(category) OVER (PARTITION BY merchant_id ORDER BY month_start)
)
SELECT merchant_id, row_number() OVER w AS version, category, month_start AS valid_from,
       lead(month_start) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY merchant_id ORDER BY month_start)
