"""DuckDB reference queries for the expected output of the clinical jobs."""

_MEASUREMENT_COLUMNS = (
    "age",
    "temperature",
    "white_cells",
    "neutrophils",
    "lymphocytes",
    "crp",
)
_SYMPTOMS = (
    "diarrhea",
    "fever",
    "coughing",
    "sore_throat",
    "nausea_vomiting",
    "fatigue",
)
_FINDINGS = (
    *_SYMPTOMS,
    "ground_glass_opacity",
    "ct_scan_results",
    "initial_pcr_diagnosis",
)


def _format_each(columns: tuple[str, ...], template: str, separator: str = ", ") -> str:
    return separator.join(template.format(column) for column in columns)


_CASES = f"""
cases AS (SELECT * REPLACE ({_format_each(_MEASUREMENT_COLUMNS, "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}")}) FROM clinic_cases)"""

_FACTORS = r"""
factors AS (
    SELECT DISTINCT case_id, diagnosis,
        lower(regexp_replace(entry, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS factor
    FROM (SELECT case_id, diagnosis, unnest(string_split(coalesce(risk_factors, ''), ',')) AS entry FROM clinic_cases)
)"""

_NULLIFY_MISSING = (
    "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {0} END AS {0}"
)

TYPED_CASES = f"""
WITH {_CASES}
SELECT c.* REPLACE ({_format_each(_FINDINGS, "CASE c.{0} WHEN 'Yes' THEN true WHEN 'No' THEN false END AS {0}")}),
    CASE WHEN {_format_each(_FINDINGS, "c.{0} NOT IN ('Yes', 'No')", " OR ")} THEN 'bad_finding'
        WHEN age < 0 THEN 'bad_age'
        WHEN {_format_each(_MEASUREMENT_COLUMNS[1:], "{0} <= 0", " OR ")} THEN 'bad_lab' END AS reason
FROM (SELECT * REPLACE ({_format_each(("diagnosis", "sex", "risk_factors", *_FINDINGS), _NULLIFY_MISSING)}) FROM cases) c"""

NUMERIC_PROFILE = f"""
WITH {_CASES},
stacked AS (SELECT * FROM cases UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_format_each(_MEASUREMENT_COLUMNS, "{0}")})))
SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    first(v ORDER BY copies DESC, v) AS top_value
FROM (SELECT column_name, v, count(v) OVER (PARTITION BY column_name, v) AS copies FROM stacked)
GROUP BY column_name"""

FLAGS = f"""
SELECT case_id, coalesce(sex = 'F', false) AS female,
    {_format_each(_FINDINGS, "CASE coalesce(c.{0}, 'No') WHEN 'Yes' THEN true WHEN 'No' THEN false END AS {0}")},
    coalesce('Yes' IN ({_format_each(_SYMPTOMS, "c.{0}")}), false) AS flu_symptoms
FROM clinic_cases c"""

MEDIAN_FILLED = f"""
WITH {_CASES}
SELECT * REPLACE (age + 0.01 AS age) FROM (
    SELECT case_id,
        {_format_each(_MEASUREMENT_COLUMNS, "coalesce({0}, (SELECT median({0}) FROM cases WHERE diagnosis IS NOT NULL)) AS {0}")}
    FROM cases
)"""

END_TAIL_FILLED = f"""
WITH {_CASES}, training AS (SELECT * FROM cases WHERE diagnosis IS NOT NULL)
SELECT case_id, {_format_each(_MEASUREMENT_COLUMNS, "coalesce({0}, (SELECT avg({0}) + 3 * stddev_samp({0}) FROM training)) AS {0}")}
FROM cases"""

FACTOR_INDICATORS = f"""
WITH {_FACTORS}
SELECT case_id, factor, factor_index
FROM factors JOIN (
    SELECT factor, CAST(row_number() OVER (ORDER BY factor) - 1 AS INTEGER) AS factor_index
    FROM factors WHERE diagnosis IS NOT NULL GROUP BY factor
) USING (factor)"""

INFORMATIVE_FACTORS = f"""
WITH {_FACTORS},
used AS (SELECT * FROM factors WHERE diagnosis IS NOT NULL),
classes AS (SELECT diagnosis, count(*) AS in_class FROM clinic_cases WHERE diagnosis IS NOT NULL GROUP BY diagnosis),
cells AS (
    SELECT factor, n_cases, in_class, coalesce(joint, 0) AS has, (SELECT sum(in_class) FROM classes) AS n
    FROM (
        SELECT factor, count(*) AS n_cases, unnest((SELECT list(diagnosis) FROM classes)) AS diagnosis
        FROM used GROUP BY factor
    )
    JOIN classes USING (diagnosis)
    LEFT JOIN (SELECT factor, diagnosis, count(*) AS joint FROM used GROUP BY ALL) USING (factor, diagnosis)
),
scores AS (
    SELECT factor, n_cases, sum(
        CASE WHEN has > 0 THEN has / n * ln(has * n / (n_cases * in_class)) ELSE 0 END
        + CASE WHEN has < in_class
            THEN (in_class - has) / n * ln((in_class - has) * n / ((n - n_cases) * in_class)) ELSE 0 END
    ) AS mutual_info
    FROM cells GROUP BY factor, n_cases
)
SELECT factor, CAST(row_number() OVER (ORDER BY round(mutual_info, 12) DESC, factor) AS INTEGER) AS place,
    mutual_info, n_cases
FROM scores QUALIFY place <= 20"""
