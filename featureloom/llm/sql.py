"""DuckDB reference queries for corpus jobs with fully specified results. They use all-pairs comparison."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, start, content[start + 1:start + 100] AS bytes
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 99)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY bytes ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, start, is_end, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS reach
    FROM (SELECT *, false AS is_end FROM repeats UNION ALL SELECT doc_id, n_bytes, true FROM texts)
    QUALIFY reach IS NULL OR start > reach
), kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (NOT is_end) AS n_spans,
        unhex(string_agg(hex(content[coalesce(reach, 0) + 1:start]), '' ORDER BY start)) AS bytes
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans, sha256(bytes) AS kept_sha256 FROM kept
"""
