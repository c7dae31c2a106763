"""Select columns by name, type or regex, and drop rows with missing values."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import BooleanType, NumericType, StringType

from featureloom.functions.values import named, nan_to_null

TYPES_BY_KIND = {"numeric": NumericType, "string": StringType, "boolean": BooleanType}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Sequence[str], source: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` is missing any of ``columns``."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_cols)}"
        )


def project(
    df: DataFrame,
    keep: Sequence[str] = (),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and rename columns. Unlike ``DataFrame.drop``, this raises an error for unknown columns."""
    rename = rename or {}
    require_columns(df, [*keep, *drop, *rename])
    return df.select(
        *(
            named(name).alias(rename.get(name, name))
            for name in keep or df.columns
            if name not in drop
        )
    )


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the "numeric", "string" or "boolean" columns. Booleans don't count as numeric."""
    matching_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TYPES_BY_KIND[kind])
    ]
    return df.select(*(named(name) for name in matching_cols if name not in exclude))


def select_by_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose names contain a match for ``pattern``."""
    return df.select(*(named(name) for name in df.columns if re.search(pattern, name)))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name, value`` rows, so that a single aggregation can cover all columns."""
    pairs = (
        struct(lit(name).alias("column_name"), value.alias("value"))
        for name, value in values.items()
    )
    return df.select(*keep, inline(array(*pairs)))


def cast_to_doubles(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to an expression that casts it to double and replaces NaN with null."""
    return {name: nan_to_null(named(name).cast("double")) for name in columns}
