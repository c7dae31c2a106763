"""Test helpers for comparing DataFrames against reference SQL and expected rows."""

import csv
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from featureloom.functions.arrays import matrix_to_list_column


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def write_table(folder, table, rows) -> str:
    """Write rows (tuples or dicts) to the Parquet file for ``table`` in ``folder`` and return the folder path."""
    schema = to_arrow_schema(table.schema())
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(folder) / f"{table.name}.parquet"
    )
    return str(folder)


def read_records(data_dir: str, table) -> list[dict]:
    """Read an input table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def write_csv(path, rows: list[dict], encoding: str = "UTF-8") -> None:
    """Write rows as a CSV file with a header."""
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(rows[0])
        writer.writerows(
            ["NaN" if value != value else value for value in row.values()]
            for row in rows
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_column(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_column(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def assert_matches_sql(df, sql: str, data_dir: str, tolerance: float = 1e-9) -> int:
    """Assert that ``df`` matches the result of ``sql`` on the tables in ``data_dir`` and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, run_sql(sql, data_dir), tolerance)
    return actual.num_rows


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_matrix(df, column: str, order_by: str) -> np.ndarray:
    """Collect an array column as a matrix, with rows sorted by the ``order_by`` column."""
    return np.stack(
        df.select(order_by, column).toArrow().sort_by(order_by)[column].to_numpy()
    )


def make_features_df(spark, features: np.ndarray, **columns):
    """Create a three-partition DataFrame with ``id``, a ``features`` array and any extra columns."""
    table = pa.table(
        {
            "id": np.arange(len(features)),
            "features": matrix_to_list_column(features),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def stored(folder, name: str) -> pd.DataFrame:
    """Read a Parquet table from ``folder`` into a pandas DataFrame."""
    return pq.read_table(Path(folder) / name).to_pandas()


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_waves(df):
    """Add a ``features`` array of four sinusoidal values derived from ``id``."""
    return df.selectExpr(
        "*",
        "array(sin(id), sin(2 * id) * 2, sin(3 * id) * 3, sin(4 * id) * 4) AS features",
    )


@contextmanager
def copied_columns(spark):
    """Record the names of columns that are persisted, checkpointed or repartitioned by ID within the context."""
    df_class = type(spark.range(0))
    column_names = set()

    def spy_on(method):
        return lambda df, *args: column_names.update(df.columns) or method(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("persist", "checkpoint", "repartitionById"):
            patch.setattr(df_class, method_name, spy_on(getattr(df_class, method_name)))
        yield column_names
