"""Apply user-defined functions to sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MAX_GROUP_ROWS = 1_000_000


def grouped_apply(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``func`` to each group as a pandas DataFrame sorted by ``order_by``.

    An arbitrary function needs the whole group in memory, so use this for groups of bounded size, such as
    one daily time series. A group that exceeds ``max_rows`` fails the job with a clear error
    before the worker runs out of memory. The window and daily operators have no such limit.
    """

    def apply_to_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered_batches, n_rows = [], 0
        for batch in batches:
            n_rows += len(batch)
            if n_rows > max_rows:
                raise ValueError(
                    f"a group of {', '.join(keys)} has more than {max_rows:,} rows"
                )
            buffered_batches.append(batch)
        yield func(
            pd.concat(buffered_batches).sort_values(list(order_by), ignore_index=True)
        )

    return df.groupBy(*keys).applyInPandas(apply_to_group, schema)
