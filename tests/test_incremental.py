"""Tests that incremental loads and streams match the batch result regardless of arrival order or interruptions."""

import itertools
import re
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from featureloom.plans.prices import sql
from featureloom.plans.prices.deliveries import trading_table
from featureloom.runtime import create_local_df
from featureloom.sources.outputs import Outputs
from featureloom.sources.revisions import VersionedTable
from tests.support import get_physical_plan, collect_sorted_rows


def write_input_batch(folder, table, name: str, rows: list[dict]) -> None:
    (folder / table.name).mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema())),
        folder / table.name / f"{name}.parquet",
    )


@contextmanager
def stopped_in(table: str, change: int):
    """Inject a failure into append number ``change`` (1-based) to ``table``, after writing about half of its rows."""
    original_append = VersionedTable.append
    append_counter = itertools.count(1)

    def append_or_fail(self, rows, *args, **kwargs):
        if self.folder.endswith(table) and next(append_counter) == change:
            original_append(
                self, rows.where(xxhash64(*self.key) % 2 == 0), *args, **kwargs
            )
            raise RuntimeError("stopped on purpose")
        original_append(self, rows, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedTable, "append", append_or_fail)
        yield


def list_data_files(folder) -> set[str]:
    return set(map(str, folder.glob("*/*.parquet")))


def test_merge_upserts_and_deletes_with_partition_pruning(spark, tmp_path):
    def make_df(*values):
        return create_local_df(
            spark, [(symbol, day, value) for symbol, value in values], table.columns
        )

    day = date(2021, 3, 1)
    schema = "symbol string, trade_day date, value double"
    table = trading_table(Outputs.of(spark, tmp_path), "levels", schema)
    scope_df = make_df(*((symbol, None) for symbol in "abcd")).drop("value")
    table.append(make_df(("other", 0.0)), lit(1))
    for expected in (
        [("a", 1.0), ("b", None), ("c", 3.0)],
        *[[("b", None), ("c", None), ("d", 4.0)]] * 2,
        [("a", 1.0)],
    ):
        table.merge(make_df(*expected, ("outside", 9.0)), scope_df)
        assert collect_sorted_rows(table.read(), "symbol", "value") == [
            *expected,
            ("other", 0.0),
        ]
    assert spark.read.parquet(table.folder).count() == 1 + 3 + 3 + 0 + 4
    assert re.search(
        r"PartitionFilters: \[[^\]]*2021-03-01", get_physical_plan(table.read(scope_df))
    )


def test_compaction_keeps_only_current_rows_and_preserves_write_semantics(
    spark, tmp_path
):
    def make_df(**values):
        return create_local_df(
            spark,
            [(symbol, date(2021, 3, 1), value) for symbol, value in values.items()],
            table.columns,
        )

    table = trading_table(
        Outputs.of(spark, tmp_path),
        "levels",
        "symbol string, trade_day date, value double",
    )
    assert table.compact_to(f"{tmp_path}/empty").read().count() == 0
    table.append(make_df(a=1.0, b=2.0, c=3.0), lit(5))
    table.merge(make_df(a=1.5), make_df(a=None, b=None).drop("value"))
    original_files = list_data_files(tmp_path / "levels")
    compacted = table.compact_to(f"{tmp_path}/compact")
    assert (
        spark.read.parquet(compacted.folder).count() == 2
        and len(list_data_files(tmp_path / "compact")) == 1
    )
    assert list_data_files(tmp_path / "levels") == original_files

    for target in (table, compacted):
        target.append(make_df(c=0.0), lit(4))
        target.merge(make_df(b=7.0), make_df(b=None).drop("value"))
        assert collect_sorted_rows(target.read(), "symbol", "value") == [
            ("a", 1.5),
            ("b", 7.0),
            ("c", 3.0),
        ]
    with pytest.raises(FileExistsError):
        table.compact_to(compacted.folder)
