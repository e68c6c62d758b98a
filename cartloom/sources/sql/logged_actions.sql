-- The rows of the CSV event log, with their times.
SELECT *, CASE
    WHEN regexp_full_match(logged_at, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d')
        THEN try_strptime(logged_at, '%d/%b/%Y:%H:%M:%S')
    WHEN regexp_full_match(logged_at, '\d{4}-\d\d-\d\d') THEN try_strptime(logged_at, '%Y-%m-%d')
END AS event_time
FROM action_log
