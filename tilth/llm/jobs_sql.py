"""Brute-force reference implementations of corpus jobs in DuckDB SQL."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, max([floor(1024 * x::DOUBLE) FOR x IN embedding]) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.weights, d.weights)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\xC0-\xFF]+')) AS run FROM documents)
    WHERE length(run) >= 7
    GROUP BY word
    HAVING n >= 2
), shortened AS (
    SELECT word, n, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other, b.n FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT a.word, b.word, b.n FROM shortened a JOIN words b ON a.rest = b.word
    UNION SELECT a.word, b.word, b.n FROM words a JOIN shortened b ON a.word = b.rest
), forms AS (
    SELECT
        word, w.n, count(other) AS n_near,
        first(other ORDER BY near.n DESC, other) FILTER (near.n >= 10 * w.n) AS form,
        max(near.n) FILTER (near.n >= 10 * w.n) AS form_n
    FROM words w LEFT JOIN near USING (word)
    GROUP BY word, w.n
), chains AS (
    SELECT word, word AS root, form AS next_form FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.next_form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next_form IS NULL
"""
