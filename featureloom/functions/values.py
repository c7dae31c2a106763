"""Boolean flags, value recoding and arithmetic with explicit null handling."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    lit,
    nanvl,
    pmod,
    raise_error,
    transform,
    try_divide,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may inline an expression into a lambda that references it, re-evaluating it for every element.
    Lambdas inside ``func`` must not capture its argument, because Spark cannot pass such an expression
    to a Python UDF.
    """
    return transform(array(as_column(value)), func)[0]


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregations skip it."""
    return nanvl(as_column(value), lit(None).cast("double"))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer floor division; ``/`` would cast to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def equals_flag(value: ColumnOrName, expected: Any) -> Column:
    """Compare the value to ``expected`` with null-safe equality, returning false instead of null."""
    return as_column(value).eqNullSafe(expected)


def recode_boolean(
    value: ColumnOrName,
    true_value: str = "Yes",
    false_value: str = "No",
    strict: bool = False,
) -> Column:
    """Convert exact matches of ``true_value`` and ``false_value`` to booleans, preserving nulls.

    Any other string fails the job if ``strict``, and returns null otherwise.
    """
    text = as_column(value)
    flag = when(text == true_value, True).when(text == false_value, False)
    if strict:
        flag = flag.when(
            text.isNotNull(),
            raise_error(concat(lit(f"neither {true_value} nor {false_value}: "), text)),
        )
    return flag


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Sum across columns, skipping nulls. Returns 0 if all values are null."""
    zero = lit(0).cast("bigint")
    return reduce(
        operator.add, (coalesce(as_column(column), zero) for column in columns), zero
    )


def any_flag(flags: Sequence[ColumnOrName], at_least: int = 1) -> Column:
    """Check whether ``at_least`` or more of the boolean columns are true. Never returns null."""
    return row_sum([as_column(flag).cast("int") for flag in flags]) >= at_least


def map_values(value: ColumnOrName, mapping: Mapping, default: Any = None) -> Column:
    """Look up the value in ``mapping``, falling back to ``default`` for unmapped or null values."""
    lookup = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup, as_column(value)), lit(default))


def relative_change(value: ColumnOrName, target: ColumnOrName) -> Column:
    """Return ``(target - value) / value``, or null if ``value`` is 0."""
    return try_divide(as_column(target) - as_column(value), as_column(value))


def change_label(value: ColumnOrName, target: ColumnOrName) -> Column:
    """Check whether the relative change is strictly positive. Returns false if it is undefined."""
    return coalesce(relative_change(value, target) > 0, lit(False))


def polynomial_features(
    input_cols: Sequence[str], degree: int = 2
) -> dict[str, Column]:
    """Return the input columns and all their products up to ``degree``, keyed by name, without a bias term."""
    inputs = {name: named(name).cast("double") for name in input_cols}
    return {
        "*".join(factors): reduce(operator.mul, (inputs[name] for name in factors))
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(input_cols, term_degree)
    }
