-- Each line of each landed file version once.
SELECT DISTINCT source_file, file_time, line_no, line FROM quote_lines
