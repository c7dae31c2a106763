"""Loading, profiling and splitting the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureloom.catalog import job
from featureloom.functions.values import map_values
from featureloom.operators.columns import project
from featureloom.operators.profiling import profile_text, value_counts
from featureloom.operators.splits import (
    random_split,
    stratified_folds,
    stratified_sample,
    stratified_split,
)
from featureloom.plans.evaluation import FOLDS
from featureloom.runtime import repartition_if_small
from featureloom.sources.csv_files import scan_csv
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import POSTS, DataLocation

# Test and fine-tuning fractions of the posts, the evaluation fraction of the fine-tuning sample, and the label encoding.
TEST_SIZE = 0.2
TUNING_FRACTION = 0.1
TUNING_EVAL_SIZE = 0.3
SENTIMENT_CODES = {"negative": 0, "neutral": 1, "positive": 2}


def read_texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the posts, repartitioning small inputs to parallelise text processing."""
    return repartition_if_small(POSTS.read(spark, data), "post_id")


def filter_labelled(posts: DataFrame) -> DataFrame:
    """Return the posts that have a sentiment label and can be used for training."""
    return posts.where(col("sentiment").isNotNull())


def tuning_sample(posts: DataFrame) -> DataFrame:
    """Draw a 10% stratified sample and split it 70:30, setting ``side`` to "train", "eval" or "unused"."""
    flagged_df = stratified_sample(posts, "sentiment", "post_id", TUNING_FRACTION)
    sample_df = random_split(
        flagged_df.where("sampled"), "post_id", TUNING_EVAL_SIZE
    ).replace("test", "eval", "side")
    split_df = sample_df.unionByName(
        flagged_df.where("NOT sampled").withColumn("side", lit("unused"))
    )
    return split_df.withColumn("label", map_values("sentiment", SENTIMENT_CODES))


@job
def load_post_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load posts from CSV files with schema inference, preserving their text verbatim."""
    raw_df = scan_csv(
        spark, POSTS.locate(spark, data), text_columns=["text", "sentiment"]
    )
    posts = project(raw_df, keep=POSTS.schema().names).withColumn(
        "post_id", col("post_id").cast("bigint")
    )
    return Outputs.of(spark, output).write("posts", posts)


@job
def posts_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the text and sentiment columns: nulls, distinct counts, modes, lengths and duplicates."""
    return profile_text(POSTS.read(spark, data), ["text", "sentiment"])


@job
def sentiment_shares(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the class distribution; the largest share is the majority-class baseline accuracy."""
    return value_counts(POSTS.read(spark, data), "sentiment", count="n_posts")


@job
def posts_stratified_split(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write a stratified train/test split of the labelled posts, with exact class proportions."""
    split_df = stratified_split(
        filter_labelled(POSTS.read(spark, data)), "sentiment", "post_id", TEST_SIZE
    )
    return (
        Outputs.of(spark, output).write_parts("posts", split_df, by="side").drop("text")
    )


@job
def posts_tuning_sample(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sample labelled posts for encoder fine-tuning and evaluation, and encode their labels."""
    return tuning_sample(filter_labelled(POSTS.read(spark, data))).select(
        "post_id", "label", "side", "class_sample_rows"
    )


@job
def posts_stratified_folds(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign the labelled posts to three stratified folds in ``post_id`` order."""
    return stratified_folds(
        filter_labelled(POSTS.read(spark, data, ["post_id", "sentiment"])),
        "sentiment",
        "post_id",
        FOLDS,
    )
