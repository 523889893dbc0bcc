WITH issues AS (
    SELECT * FROM {{clean_transactions}} UNION ALL BY NAME SELECT * FROM {{apply_reissues}}
), counted AS (
    SELECT source_file, purchase_date, holder, card_last4, category, merchant, installment_label,
           amount_brl, amount_usd, fx_rate,
           count(*) - count(revision) AS copies_before, count(revision) AS copies_after
    FROM issues
    GROUP BY ALL
)
SELECT *,
       CASE 0 WHEN copies_before THEN 'added' WHEN copies_after THEN 'removed' ELSE 'recounted' END
           AS change,
       (copies_after - copies_before) * amount_brl AS delta
FROM counted
WHERE copies_before <> copies_after
