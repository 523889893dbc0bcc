SELECT source_file, line_no, defect AS reason, n_bytes FROM {{data_lines}} WHERE defect IS NOT NULL
