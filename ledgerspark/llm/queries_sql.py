"""DuckDB statements for the parts of the corpus queries that can be expressed in SQL."""

# Score each document with an add-one smoothed unigram model. The ``training`` view lists the
# training document ids, and the empty string represents the end-of-document token.
WORD_FREQUENCY_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS word
    FROM documents
),
counts AS (
    SELECT word, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY word
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id
"""
