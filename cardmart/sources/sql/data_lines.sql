-- Every line after a header, with the header's names and the line's defect, if it has one.
WITH lines AS {{file_lines}}
SELECT file_name AS source_file, line.line_no, line.n_bytes, line.fields, header.fields AS names,
       CASE
           WHEN line.fields IS NULL OR header.fields IS NULL THEN 'encoding'
           WHEN len(line.fields) > len(header.fields) THEN 'too_many_fields'
       END AS defect
FROM lines AS line
JOIN lines AS header USING (file_name)
WHERE header.line_no = 0 AND line.line_no > 0
