SELECT source_file, line_no, holder, card_last4 FROM {{checked_lines}}
