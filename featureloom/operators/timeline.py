"""What identifies the rows of many time series, and how the series are cut for parallel work."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, unix_micros, when, xxhash64

from featureloom.functions.clock import HOUR, local_date, to_micros
from featureloom.functions.values import floor_div
from featureloom.runtime import estimate_size_bytes, estimate_num_partitions

BLOCK = "_block"
SEGMENT = "_stretch"
MAX_SEGMENT = 24
BLOCK_ROWS = 1_000_000
SLICE_COUNTS = (6, 60, 360)
SAMPLE_PER_FULL_BLOCK = 36_000
STORED_BYTES_PER_ROW = 8
MAX_DENSE_SERIES = 1_000


@dataclass(frozen=True)
class Timeline:
    """Series named by the non-null columns ``keys``, with one row per instant in ``ts``.

    Days are those of ``zone``, and ``day`` names their column.

    Windows run over one block of time of one series, never over a whole series, so the busiest
    series spreads over as many tasks as it has blocks. A block lasts for one ``period``, or for
    one of its ``slices`` in a dense series. ``dense`` holds hashes of the keys of those series;
    None means all of them.

    A large table is shuffled into a number of ``partitions``, in stretches of ``stretch`` blocks that stay together.
    """

    keys: tuple[str, ...]
    ts: str
    zone: str = "UTC"
    day: str = "day"
    period: timedelta = HOUR
    slices: int = 1
    dense: tuple[int, ...] | None = None
    stretch: int = 1
    partitions: int | None = None

    @property
    def stretch_keys(self) -> list[str]:
        """The columns that name a stretch. One of a single block needs no number of its own."""
        return [*self.keys, SEGMENT if self.stretch > 1 else BLOCK]

    def instant(self) -> Column:
        """Microseconds since the epoch."""
        return unix_micros(self.ts)

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the local date, unless it is there."""
        return (
            df
            if self.day in df.columns
            else df.withColumn(self.day, local_date(self.ts, self.zone))
        )

    def is_dense(self) -> Column:
        """Whether the row's series is cut into slices."""
        return lit(True) if self.dense is None else self._series().isin(*self.dense)

    def block_of(self, instant: Column) -> Column:
        """The number of the block that holds an ``instant`` of the row's series."""
        length = when(self.is_dense(), to_micros(self.period) // self.slices).otherwise(
            to_micros(self.period)
        )
        # A key that cannot be null makes joins add no filter, so their two sides can share a shuffle.
        return coalesce(floor_div(instant, length), lit(0))

    def stretch_of(self, block: Column) -> Column:
        """The number of the stretch that holds a ``block``."""
        return coalesce(floor_div(block, self.stretch), lit(0))

    def with_stretch(self, df: DataFrame) -> DataFrame:
        """Add the numbers of the block and of its stretch, unless they are there."""
        rows = self.with_block(df)
        if self.stretch == 1 or SEGMENT in rows.columns:
            return rows
        return rows.withColumn(SEGMENT, self.stretch_of(col(BLOCK)))

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the block number, unless it is there.

        Window operators keep a block number that they are given, which lets a chain of them
        share one shuffle.
        """
        return (
            df
            if BLOCK in df.columns
            else df.withColumn(BLOCK, self.block_of(self.instant()))
        )

    def sized_for(self, df: DataFrame, max_rows: int = BLOCK_ROWS) -> Timeline:
        """This timeline with slices for the series whose periods could exceed ``max_rows``.

        Density is estimated from a sample, which can affect the speed but never a result. The
        finest slice of an hour cannot hold more than ten million distinct instants. An input too
        small to fill a block is not scanned. A large one also gets its partitions, and stretches of
        up to twice ``max_rows``.
        """
        if estimate_size_bytes(df) <= max_rows * STORED_BYTES_PER_ROW:
            return self
        rate = min(1.0, SAMPLE_PER_FULL_BLOCK / max_rows)
        finest = replace(self, slices=SLICE_COUNTS[-1], dense=None)
        sample = finest.with_block(df.select(*self.keys, self.ts).sample(rate, seed=0))
        counts = sample.groupBy(self._series().alias("series"), BLOCK).count()
        peaks = counts.groupBy("series").agg(
            (F.max("count") / rate * finest.slices / max_rows).alias("needed")
        )
        leading = peaks.orderBy(desc("needed")).take(MAX_DENSE_SERIES + 1)
        sized = self
        if leading and (partitions := estimate_num_partitions(df)):
            sized = replace(
                self,
                partitions=partitions,
                stretch=max(1, min(MAX_SEGMENT, int(2 / leading[0].needed))),
            )
        if not (busiest := [row for row in leading if row.needed > 1]):
            return sized
        slices = next(
            (n for n in SLICE_COUNTS if n >= busiest[0].needed), finest.slices
        )
        dense = (
            tuple(row.series for row in busiest)
            if len(busiest) <= MAX_DENSE_SERIES
            else None
        )
        return replace(sized, slices=slices, dense=dense)

    def _series(self) -> Column:
        return xxhash64(lit(0), *self.keys)
