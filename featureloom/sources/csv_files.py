"""Read CSV files with a header row, preserving the original field text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from featureloom.functions.values import named
from featureloom.operators.columns import require_columns

# Field values treated as null, whether or not they are quoted.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")


def read_raw_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    encoding: str = "UTF-8",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with every column as a raw string.

    The first file's header must contain ``required_columns``, in any order. Tasks validate the
    other files' headers against it and fail on a mismatch. Quoted line breaks require
    ``multiline``, which prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, encoding=encoding, escape='"', mode="FAILFAST"
    )
    if multiline:
        # Set lineSep explicitly: with auto-detection, the parser also rewrites line breaks in quoted fields.
        header = spark.read.text(path, lineSep="\n").first()
        reader = reader.options(
            multiLine=True,
            lineSep="\r\n" if header and header.value.endswith("\r") else "\n",
        )
    raw_df = reader.csv(path)
    require_columns(raw_df, required_columns, path)
    return raw_df


def _null_if_missing(name: str, missing_tokens: Sequence[str]) -> Column:
    return when(~named(name).isin(*missing_tokens), named(name))


def cast_field(
    field: StructField, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Cast a string column to its declared type. A value that cannot be cast fails the job."""
    text = _null_if_missing(field.name, missing_tokens)
    if isinstance(field.dataType, StringType):
        return text
    # Exporters write integers as floats (e.g. 3.0) when the column contains nulls.
    normalized = (
        regexp_replace(text, r"\.0*\z", "")
        if isinstance(field.dataType, IntegralType)
        else text
    )
    error_message = concat(
        lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), text
    )
    return when(
        text.isNotNull(),
        coalesce(normalized.try_cast(field.dataType), raise_error(error_message)),
    )


def infer_schema(
    raw_df: DataFrame,
    text_columns: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> StructType:
    """Infer the narrowest type that fits all values of each column, in a single pass.

    Spark's built-in inference supports only one null token and would infer ``1, NA`` as string.
    ``text_columns`` are always typed as strings.
    """
    candidate_types = (BooleanType(), LongType(), DoubleType())

    def build_type_checks(name: str) -> Column:
        text = _null_if_missing(name, missing_tokens)
        checks = (
            text.isin("true", "false", "True", "False", "TRUE", "FALSE"),
            text.try_cast("bigint").isNotNull(),
            text.try_cast("double").isNotNull(),
        )
        return array(*(bool_and(when(text.isNotNull(), check)) for check in checks))

    untyped_columns = [name for name in raw_df.columns if name not in text_columns]
    matches = (
        raw_df.agg(*map(build_type_checks, untyped_columns)).first()
        if untyped_columns
        else ()
    )
    inferred = {
        name: candidate_types[flags.index(True)]
        for name, flags in zip(untyped_columns, matches)
        if any(flags)
    }
    return StructType(
        [StructField(name, inferred.get(name, StringType())) for name in raw_df.columns]
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "UTF-8",
    multiline: bool = True,
    text_columns: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read the ``schema`` columns from CSV files, or all columns with inferred types if no schema is given."""
    raw_df = read_raw_csv(
        spark, path, schema.names if schema else text_columns, encoding, multiline
    )
    schema = schema or infer_schema(raw_df, text_columns, missing_tokens)
    return raw_df.select(
        *(cast_field(field, missing_tokens).alias(field.name) for field in schema)
    )
