-- Every line of the raw log, with its tokens (counted from 1 here) and why it is malformed, if it is.
SELECT *, CASE
    WHEN len(tokens) < 9 THEN 'too_short'
    WHEN NOT regexp_full_match(tokens[7], '[0-9]{1,18}') THEN 'bad_user'
    WHEN NOT regexp_full_match(tokens[6], '[0-9]{1,9}') THEN 'bad_preference'
END AS reason
FROM (SELECT file_date, raw_line, string_split(raw_line, ' ') AS tokens FROM access_log)
