SELECT txn_id, amount_usd, fx_rate, amount_brl,
       round(amount_usd::DECIMAL(24, 2) * fx_rate, 2) AS expected_brl,
       abs(amount_brl) - expected_brl AS difference,
       CASE WHEN fx_rate <= 0 THEN 'no_rate'
            WHEN abs(difference) > 0.01 + 0.005 * amount_usd THEN 'mismatch' END AS problem
FROM dw_transactions
WHERE amount_usd > 0 AND problem IS NOT NULL
