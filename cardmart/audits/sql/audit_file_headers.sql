WITH files AS (
    SELECT file_name, count(*) - 1 AS n, any_value(fields) FILTER (line_no = 0) AS names,
           ['Data de Compra', 'Nome no Cartão', 'Final do Cartão', 'Categoria', 'Descrição',
            'Parcela', 'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)'] AS expected
    FROM {{file_lines}}
    GROUP BY file_name
), judged AS (
    SELECT file_name, n,
           if(names IS NULL, NULL, 9 - len(list_intersect(expected, names))) AS n_missing,
           CASE
               WHEN NOT file_name GLOB 'Fatura_*.csv' THEN 'ignored'
               WHEN n IS NULL THEN 'empty'
               WHEN names IS NULL THEN 'bad_encoding'
               WHEN n_missing > 0 THEN 'missing_columns'
               WHEN len(names) > 9 THEN 'extra_columns'
               WHEN names <> expected THEN 'reordered'
               ELSE 'standard'
           END AS status
    FROM statement_files
    LEFT JOIN files USING (file_name)
)
SELECT file_name, status, n_missing, if(status = 'empty', 0, n) AS data_lines FROM judged
