WITH {{tails}}
SELECT station, file_name, row_no, line_text FROM tail_lines
