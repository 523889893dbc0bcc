-- Every merchant with the letters of its name after any prefix, in plain capitals.
SELECT *,
       regexp_replace(
           translate(
               upper(replace(split_part(merchant, '*', -1), 'ß', 'ss')),
               'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'
           ),
           '[^A-Z]', '', 'g'
       ) AS name_key
FROM dw_merchants
