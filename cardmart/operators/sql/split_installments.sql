SELECT source_file, line_no, installment_label, installment_no, installment_count
FROM {{checked_lines}}
