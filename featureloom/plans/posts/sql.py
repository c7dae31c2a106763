"""DuckDB reference queries for the expected output of the post jobs."""

_SPACE = r"\t-\r\x{85}\p{Z}"

_TOKENS = r"""
tokens AS (
    SELECT post_id, sentiment, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}') AS tokens,
        regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]{2,}') AS cased_tokens
    FROM airline_posts
)"""

_TERMS = f"""{_TOKENS},
words AS (SELECT post_id, sentiment, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM tokens),
terms AS (
    SELECT * FROM (
        SELECT post_id, sentiment, unnest([1, 2, 3]) AS n_words,
            unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS term
        FROM (
            SELECT *, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
            FROM words WINDOW w AS (PARTITION BY post_id ORDER BY place)
        )
    )
    WHERE term IS NOT NULL
),
known AS (
    SELECT term, n_words, count(*) AS term_count, count(DISTINCT post_id) AS post_count,
        ln((1 + (SELECT count(sentiment) FROM airline_posts)) / (1 + count(DISTINCT post_id))) + 1 AS idf
    FROM terms WHERE sentiment IS NOT NULL GROUP BY term, n_words
)"""

_COUNTS = f"""{_TERMS},
counts AS (
    SELECT post_id, term, term_index, idf, CAST(count(*) AS INTEGER) AS n
    FROM terms JOIN (
        SELECT term, idf, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index
        FROM (SELECT * FROM known ORDER BY term_count DESC, term LIMIT 5000)
    ) USING (term)
    GROUP BY post_id, term, term_index, idf
)"""

LOADED_POSTS = """
SELECT post_id, CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN text END AS text,
    CASE WHEN sentiment NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN sentiment END AS sentiment
FROM airline_posts"""

TEXT_PROFILE = """
SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
    first(v ORDER BY copies DESC, v) AS top_value, max(copies) AS top_count,
    CAST(min(length(v)) AS INTEGER) AS min_length, avg(length(v)) AS mean_length,
    CAST(max(length(v)) AS INTEGER) AS max_length,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT text, sentiment FROM airline_posts)) AS duplicate_rows
FROM (
    SELECT column_name, v, count(v) OVER (PARTITION BY column_name, v) AS copies
    FROM airline_posts UNPIVOT INCLUDE NULLS (v FOR column_name IN (text, sentiment))
)
GROUP BY column_name"""

SENTIMENT_SHARES = """
SELECT sentiment, count(*) AS n_posts, count(*) / (SELECT count(sentiment) FROM airline_posts) AS share
FROM airline_posts WHERE sentiment IS NOT NULL GROUP BY sentiment"""

STRATIFIED_FOLDS = """
SELECT post_id, sentiment, CAST(ntile(3) OVER (PARTITION BY sentiment ORDER BY post_id) - 1 AS INTEGER) AS fold
FROM airline_posts WHERE sentiment IS NOT NULL"""

TOKENS = f"""
WITH {_TOKENS}
SELECT post_id, tokens, cased_tokens, [t FOR t IN tokens IF NOT list_contains(dropped, t)] AS content_tokens
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS dropped FROM tokens)"""

CLEAN_TEXT = rf"""
SELECT post_id, trim(regexp_replace(
    regexp_replace(
        regexp_replace(text, '(^|[^A-Za-z0-9])(?i:https?://|www\.)[^{_SPACE}]*', '\1', 'g'),
        '(^|[{_SPACE}])-?[0-9]+([.,][0-9]+)*', '\1', 'g'),
    '[{_SPACE}]+', ' ', 'g'), ' ') AS clean_text
FROM airline_posts"""

TOP_TERMS = f"""
WITH {_TERMS}
SELECT variant, CAST(row_number() OVER (PARTITION BY variant ORDER BY term_count DESC, term) AS INTEGER) AS place,
    term, term_count
FROM (SELECT *, unnest(['all', 'content']) AS variant FROM known WHERE n_words = 1)
WHERE variant = 'all' OR term NOT IN (SELECT word FROM stop_words)
QUALIFY place <= 10"""

NGRAM_VOCABULARY = f"""
WITH {_TERMS}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, n_words, term_count, post_count FROM known"""

IDF_TABLE = f"WITH {_TERMS} SELECT term, post_count, idf FROM known WHERE n_words = 1"

TERM_MATRIX = f"""
WITH {_TERMS}
SELECT post_id, term, term_index, count(*) AS term_count
FROM terms
JOIN (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index FROM known WHERE n_words = 1) USING (term)
GROUP BY post_id, term, term_index"""

COUNT_VECTORS = f"""
WITH {_COUNTS}
SELECT post_id, coalesce(indexes, []) AS term_indexes, coalesce(ns, []) AS term_counts, coalesce(texts, []) AS terms
FROM airline_posts LEFT JOIN (
    SELECT post_id, list(term_index ORDER BY term_index) AS indexes, list(n ORDER BY term_index) AS ns,
        list(term ORDER BY term_index) AS texts
    FROM counts GROUP BY post_id
) USING (post_id)"""

TFIDF_VECTORS = f"""
WITH {_COUNTS}
SELECT post_id, term, term_index, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY post_id)) AS weight
FROM counts"""
