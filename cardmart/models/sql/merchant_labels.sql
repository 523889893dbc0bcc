-- Every merchant's known category, and whether it is learned from or held out.
WITH labels AS (
    SELECT merchant_id, category AS label
    FROM {{debits}}
    JOIN dw_categories USING (category_id)
    WHERE category <> 'Não categorizado'
    GROUP BY merchant_id, category
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, category) = 1
)
SELECT merchant_id,
       CASE WHEN label IS NULL THEN 'unlabeled' WHEN merchant_id % 5 = 0 THEN 'test' ELSE 'train'
       END AS split,
       label
FROM dw_merchants
LEFT JOIN labels USING (merchant_id)
