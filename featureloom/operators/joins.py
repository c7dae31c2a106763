"""Join helpers for lookups and series alignment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from featureloom.functions.values import named
from featureloom.runtime import materialize_lookup


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    key_aliases = {key: f"_other_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        named(key).eqNullSafe(named(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def decode_labels(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Look up the class name for each row's class ID. Unknown and null IDs map to null."""
    return df.join(materialize_lookup(lookup_df), on, "left")


def align_series(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Align series with a full outer join on the given keys."""
    return reduce(lambda left, right: left.join(right, list(on), "full"), dfs)
