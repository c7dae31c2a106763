"""DuckDB reference queries that define the expected output of the recidivism jobs."""

GROUPS = "SELECT race, count(two_year_recid) > 0 AS in_training FROM defendants GROUP BY race"

CATEGORY_CODES = """
SELECT defendant_id, CASE sex WHEN 'Female' THEN 1 ELSE 0 END AS sex_code, age,
    CASE race WHEN 'Caucasian' THEN 0 WHEN 'African-American' THEN 1 WHEN 'Hispanic' THEN 2 ELSE 3 END AS race_code,
    priors_count, CASE c_charge_degree WHEN 'F' THEN 1 ELSE 0 END AS charge_code,
    CAST(coalesce(list_sum([juv_fel_count, juv_misd_count, juv_other_count]), 0) AS BIGINT) AS juv_count,
    two_year_recid
FROM defendants WHERE age IS NOT NULL AND priors_count IS NOT NULL"""

_KNOWN_CATEGORIES = "(SELECT list({0} ORDER BY {0} NULLS LAST) FROM (SELECT DISTINCT {0} FROM training)) AS known_{0}"
_ONE_HOT = "[CAST(c IS NOT DISTINCT FROM {0} AS INTEGER) FOR c IN known_{0}]"
_SCALED = "({0} - (SELECT avg({0}) FROM training)) / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM training)"
_CATEGORICAL_COLUMNS = ("race", "sex", "c_charge_degree")

ENCODED_FEATURES = f"""
WITH training AS (SELECT * FROM defendants WHERE two_year_recid IS NOT NULL),
flagged AS (
    SELECT *, [{", ".join(map(_ONE_HOT.format, _CATEGORICAL_COLUMNS))}] AS parts
    FROM (SELECT *, {", ".join(map(_KNOWN_CATEGORIES.format, _CATEGORICAL_COLUMNS))} FROM defendants)
)
SELECT defendant_id,
    CASE WHEN list_sum(flatten(parts)) = 3
        THEN flatten([CASE WHEN len(p) = 2 THEN p[2:] ELSE p END FOR p IN parts]) END AS indicators,
    {_SCALED.format("age")} AS age_scaled, {_SCALED.format("priors_count")} AS priors_scaled
FROM flagged"""

CLASSIFICATION_REPORT = """
WITH scored AS (
    SELECT two_year_recid AS truth, CAST(risk_score >= 0.5 AS INTEGER) AS guess
    FROM defendants WHERE two_year_recid IS NOT NULL AND NOT isnan(risk_score)
),
classes AS (
    SELECT entry, support, hits, coalesce(hits / nullif(guessed, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT CAST(c AS VARCHAR) AS entry, (SELECT count(*) FROM scored WHERE truth = c) AS support,
            (SELECT count(*) FROM scored WHERE guess = c) AS guessed,
            (SELECT count(*) FROM scored WHERE truth = c AND guess = c) AS hits
        FROM (SELECT truth AS c FROM scored UNION SELECT guess FROM scored)
    )
)
SELECT entry, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM (
    SELECT entry, p, r, f, support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support) FROM classes
    UNION ALL SELECT 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
        sum(hits) / sum(support), sum(support) FROM classes
)"""

SCORE_PERFORMANCE = """
WITH scored AS (
    SELECT race, risk_score, two_year_recid = 1 AS truth, risk_score >= 0.5 AS guess
    FROM defendants WHERE two_year_recid IN (0, 1) AND NOT isnan(risk_score)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope, race ORDER BY risk_score)
        + (count(*) OVER (PARTITION BY scope, race, risk_score) - 1) / 2 AS mid_rank
    FROM (
        SELECT 'all' AS scope, * REPLACE ('' AS race) FROM scored
        UNION ALL SELECT 'race', * FROM scored WHERE race IS NOT NULL
    )
),
counted AS (
    SELECT scope, race, count(*) AS n_rows, count(*) FILTER (truth) AS positives, count(*) FILTER (guess) AS flagged,
        count(*) FILTER (truth AND guess) AS found, count(*) FILTER (truth = guess) AS correct,
        sum(mid_rank) FILTER (truth) AS rank_sum
    FROM ranked GROUP BY scope, race
)
SELECT scope, race, n_rows, coalesce(found / nullif(positives, 0), 0) AS recall,
    coalesce(found / nullif(flagged, 0), 0) AS precision,
    coalesce(2 * found / nullif(positives + flagged, 0), 0) AS f1, correct / n_rows AS accuracy,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (n_rows - positives), 0) AS auc
FROM counted"""
