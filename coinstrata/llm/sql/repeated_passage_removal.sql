-- uses: numbered_words
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM numbered_words
), judged AS (
    SELECT *, position + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS copied
    FROM windows
), marked AS (
    SELECT *, bool_or(copied) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
