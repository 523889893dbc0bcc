SELECT source_file, line_no, defect FROM {{data_lines}}
