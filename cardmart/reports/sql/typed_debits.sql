-- Every debit with the way it is paid.
SELECT *,
       CASE sign(installment_count::BIGINT - 1)
           WHEN 0 THEN 'À vista (Única)' WHEN 1 THEN 'Parcelado' ELSE 'Não identificado'
       END AS payment_type
FROM {{debits}}
