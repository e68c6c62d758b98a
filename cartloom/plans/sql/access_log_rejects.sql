-- uses: log_lines
SELECT file_date, raw_line, reason FROM log_lines WHERE reason IS NOT NULL
