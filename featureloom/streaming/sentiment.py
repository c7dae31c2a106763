"""Streaming sentiment scoring for posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from featureloom.catalog import job
from featureloom.plans.posts.scoring import score_posts
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import POSTS, DataLocation
from featureloom.streaming.running import build_append_sink, run_streams


@job
def keep_posts_scored(
    spark: SparkSession,
    data: DataLocation,
    model: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Score incoming posts with the model saved at ``model`` and append their sentiment and confidence to a table."""
    outputs = Outputs.of(spark, output)
    scored_df = score_posts(POSTS.read_stream(spark, data, files_per_batch), model)
    run_streams(
        outputs,
        {"scored_posts": build_append_sink(scored_df, outputs.path("scored_posts"))},
        every,
    )
    return spark.read.schema(scored_df.schema).parquet(outputs.path("scored_posts"))
