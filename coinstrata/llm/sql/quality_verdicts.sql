-- uses: document_words, document_lines, numbered_words
WITH windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM numbered_words QUALIFY position + 7 <= n_words
), repeated AS (
    SELECT doc_id, position FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(position, position + 8)) AS place FROM repeated) GROUP BY doc_id
), keyed AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           lower(regexp_replace(trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                                '[0-9]+', '0', 'g')) AS normal
    FROM document_lines
), marked AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal)
              > greatest(10, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS goes
    FROM keyed
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (goes) AS lines_gone, sum(line_words) FILTER (goes) AS words_gone
    FROM marked WHERE line_words > 0 GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(lines_gone, 0) AS n_boilerplate_lines,
           (len(words) - coalesce(words_gone, 0))::BIGINT AS n_words_left
    FROM document_words LEFT JOIN covered USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words_left >= 20 AND 100 * n_words_left >= 30 * n_words AS kept,
       n_boilerplate_lines, n_words_left
FROM measured
