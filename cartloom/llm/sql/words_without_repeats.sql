-- uses: document_words
WITH placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM document_words
), phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS is_repeat
    FROM phrases
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY position ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT d.doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM document_words d LEFT JOIN covered USING (row_no)
GROUP BY row_no, d.doc_id
