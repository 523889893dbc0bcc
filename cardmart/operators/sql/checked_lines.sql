-- Every statement line with its trimmed and its cleaned fields, and the reason if it is rejected.
WITH numbers AS (
    SELECT *,
           list_transform(
               [brl_text, usd_text, rate_text],
               lambda t: CASE WHEN regexp_full_match(t, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
                              THEN replace(t, ',', '.') END
           ) AS number,
           coalesce(installment_text, 'Única') AS installment_label,
           regexp_full_match(installment_label, '\d+/\d+') AS is_numbered,
           lower(installment_label) = 'única' AS is_single
    FROM {{trim_text}}
), cleaned AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') AND date_text[-4:] <> '0000'
                THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS purchase_date,
           coalesce(holder_text, 'Não informado') AS holder,
           coalesce(card_text, '0000') AS card_last4,
           if(category_text NOT IN ('', '-'), category_text, 'Não categorizado') AS category,
           if(trim(merchant_text, '"') NOT IN ('', '-'), trim(merchant_text, '"'), 'Não informado')
               AS merchant,
           try_cast(coalesce(number[1], '0') AS DECIMAL(12, 2)) AS amount_brl,
           try_cast(coalesce(number[2], '0') AS DECIMAL(12, 2)) AS amount_usd,
           try_cast(coalesce(number[3], '0') AS DECIMAL(8, 4)) AS fx_rate,
           CASE WHEN is_single THEN 1
                WHEN is_numbered THEN try_cast(split_part(installment_label, '/', 1) AS INTEGER)
           END AS installment_no,
           CASE WHEN is_single THEN 1
                WHEN is_numbered THEN try_cast(split_part(installment_label, '/', 2) AS INTEGER)
           END AS installment_count
    FROM numbers
)
SELECT *,
       CASE
           WHEN purchase_date IS NULL THEN 'date'
           WHEN length(holder) > 100 THEN 'holder'
           WHEN length(card_last4) > 4 THEN 'card'
           WHEN length(category) > 200 THEN 'category'
           WHEN length(merchant) > 200 THEN 'merchant'
           WHEN length(installment_label) > 20 THEN 'installment'
           WHEN is_numbered AND (installment_no IS NULL OR installment_count IS NULL)
               THEN 'installment'
           WHEN (abs(amount_brl) < 1e10 AND abs(amount_usd) < 1e10 AND abs(fx_rate) < 1e4)
               IS NOT TRUE THEN 'amount'
           WHEN length(source_file) > 50 THEN 'source_file'
       END AS reason
FROM cleaned
