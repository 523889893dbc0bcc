-- Every non-empty line of every statement file, numbered from 0 for the header.
-- A blob cast to text shows its bytes as escapes, so lines can be split without decoding them.
WITH texts AS (
    SELECT file_name, regexp_replace(content::VARCHAR, '^\\xEF\\xBB\\xBF', '') AS escaped
    FROM statement_files
    WHERE starts_with(file_name, 'Fatura_') AND ends_with(file_name, '.csv')
), split AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(escaped, '(\\x0D)?\\x0A'), lambda l: l <> '') AS lines
    FROM texts
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines)::BLOB AS bytes
    FROM split
)
SELECT file_name, line_no, octet_length(bytes) AS n_bytes,
       list_transform(
           regexp_extract_all(try(decode(bytes)) || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
           lambda f: if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f)
       ) AS fields
FROM lines
