WITH readable AS (
    SELECT source_file, line_no, names,
           list_transform(fields, lambda f: if(list_contains(markers, f), NULL, f)) AS fields
    FROM (SELECT *, {{missing_markers}} AS markers FROM {{data_lines}})
    WHERE defect IS NULL
)
SELECT source_file, line_no,
       fields[list_position(names, 'Data de Compra')] AS date_raw,
       fields[list_position(names, 'Nome no Cartão')] AS holder_raw,
       fields[list_position(names, 'Final do Cartão')] AS card_raw,
       fields[list_position(names, 'Categoria')] AS category_raw,
       fields[list_position(names, 'Descrição')] AS merchant_raw,
       fields[list_position(names, 'Parcela')] AS installment_raw,
       fields[list_position(names, 'Valor (em US$)')] AS usd_raw,
       fields[list_position(names, 'Cotação (em R$)')] AS rate_raw,
       fields[list_position(names, 'Valor (em R$)')] AS brl_raw
FROM readable
