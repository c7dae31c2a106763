"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from featureloom.sources.outputs import Outputs


def build_append_sink(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a sink that appends each row exactly once to a Parquet table."""
    return stream_df.writeStream.format("parquet").option("path", path)


def run_streams(
    outputs: Outputs, sinks: Mapping[str, DataStreamWriter], interval: timedelta | None
) -> None:
    """Run one query per sink concurrently, checkpointing to ``outputs``. If any query fails, stop them all."""
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, sink in sinks.items():
            queries.append(
                sink.trigger(**trigger).start(
                    checkpointLocation=outputs.path(f"progress/{name}")
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
