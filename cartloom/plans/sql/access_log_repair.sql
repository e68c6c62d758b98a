-- uses: access_log_rejects
SELECT file_date, raw_line AS rejected_line, reason, array_to_string(words, ' ') AS raw_line
FROM (SELECT *, regexp_extract_all(raw_line, '[^ \t]+') AS words FROM access_log_rejects)
WHERE len(words) >= 9 AND regexp_full_match(words[6], '[0-9]{1,9}') AND regexp_full_match(words[7], '[0-9]{1,18}')
