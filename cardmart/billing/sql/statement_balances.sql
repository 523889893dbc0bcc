WITH statements AS (
    SELECT account, due_date, count(*) AS n, sum(greatest(amount_brl, 0)) AS charges,
           sum(if(merchant = 'Pagamento Recebido', 0, least(amount_brl, 0))) AS refunds,
           sum(if(merchant = 'Pagamento Recebido', least(amount_brl, 0), 0)) AS payments
    FROM dw_transactions
    JOIN {{regular_statements}} USING (source_file)
    LEFT JOIN dw_merchants USING (merchant_id)
    GROUP BY ALL
)
SELECT *, charges + refunds AS bill,
       sum(charges + refunds + payments) OVER (PARTITION BY account ORDER BY due_date) AS balance
FROM statements
