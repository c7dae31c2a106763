"""Labelled feature rows cached for iterative training, and per-candidate views of them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    size,
    xxhash64,
)

from featureloom.functions.values import literal_array
from featureloom.learning.blocks import Block, CachedBlocks, RowTransform, packed
from featureloom.learning.matrices import Matrix, arrow_features, feature_matrix
from featureloom.learning.side_by_side import Alone, WeightedMatrixGroup, TermWeighting
from featureloom.runtime import cached, collect_bounded

MAX_CLASSES = 1_000
BLOCK_ROWS = 50_000
BLOCK_VALUES = 8 << 20
# Minimum number of blocks per table, regardless of size. Each source also gets at least two.
MIN_BLOCKS = 4


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks with the columns ``features``, ``label`` (an index into ``classes``) and ``fold``."""

    blocks: CachedBlocks
    width: int
    classes: list
    n_rows: int


@dataclass(frozen=True)
class FoldView:
    """A view of one source's rows, with an optional held-out ``fold`` and feature transform.

    The transform runs inside the task, so many feature configurations can share one cached copy of the rows.
    """

    source: int = 0
    fold: int | None = None
    derive: Callable[[Matrix], Matrix] | None = None

    def derived(self, matrix: Matrix) -> Matrix:
        """Apply the view's feature transform, if any, to ``matrix``."""
        return self.derive(matrix) if self.derive else matrix

    def of(self, block: Block, width: int) -> tuple[Matrix, np.ndarray]:
        """Return the features and labels of the block's training rows."""
        ((_, matrix, labels),) = iter_views(
            [block._replace(lane=0, lanes=1)], {0: self}, width
        )
        return matrix, labels


def _iter_folds(
    blocks: Iterable[Block], views: Mapping[int, FoldView], width: int, held_out: bool
) -> Iterator[tuple[list[int], Matrix, np.ndarray]]:
    for block in blocks:
        source_views = sorted(
            (view.fold, view_id)
            for view_id, view in views.items()
            if view.source == block.source
        )
        if assigned_views := [
            pair for index, pair in enumerate(source_views) if block.is_mine(index)
        ]:
            block_data = (
                feature_matrix(block.rows["features"], width),
                block.rows["label"].to_numpy(),
            )
        for fold, pairs in groupby(assigned_views, itemgetter(0)):
            matrix, labels = block_data
            if fold is not None:
                mask = (block.rows["fold"].to_numpy() == fold) == held_out
                matrix, labels = matrix.where(mask), labels[mask]
            yield [view_id for _, view_id in pairs], matrix, labels


def iter_views(
    blocks: Iterable[Block],
    views: Mapping[int, FoldView],
    width: int,
    held_out: bool = False,
) -> Iterator[tuple[int, Matrix, np.ndarray]]:
    """Yield (view ID, features, labels) for the training or held-out rows of each view assigned to a block's lane."""
    for view_ids, matrix, labels in _iter_folds(blocks, views, width, held_out):
        yield from (
            (view_id, views[view_id].derived(matrix), labels) for view_id in view_ids
        )


def iter_view_groups(
    blocks: Iterable[Block],
    views: Mapping[int, FoldView],
    width: int,
    held_out: bool = False,
) -> Iterator[tuple[list[int], Alone | WeightedMatrixGroup, np.ndarray]]:
    """Like ``iter_views``, but group each fold's term weightings so that they share scans of the counts."""
    for view_ids, matrix, labels in _iter_folds(blocks, views, width, held_out):
        weightings = [views[view_id].derive for view_id in view_ids]
        if len(view_ids) > 1 and all(
            isinstance(weighting, TermWeighting) for weighting in weightings
        ):
            yield view_ids, WeightedMatrixGroup(matrix, weightings), labels
        else:
            yield from (
                ([view_id], Alone(views[view_id].derived(matrix)), labels)
                for view_id in view_ids
            )


def _validate_classes(labels: Sequence) -> list:
    if not labels or None in labels:
        raise ValueError("training needs at least one row, and a label on every row")
    return sorted(labels)


def get_classes_and_row_count(df: DataFrame, label: str) -> tuple[list, int]:
    """Return the distinct labels in ascending order, and the row count."""
    class_counts = dict(
        collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes")
    )
    return _validate_classes(list(class_counts)), sum(class_counts.values())


def class_index(df: DataFrame, label: str, classes: Sequence) -> Column:
    """Return the index of each row's label in ``classes``, or -1 if it is not found."""
    class_array = literal_array(classes, df.schema[label].dataType.simpleString())
    return (array_position(class_array, col(label)) - 1).cast("int")


def count_stored_values(df: DataFrame, features: str) -> Column:
    """Return the number of values stored per row in an array or vector column."""
    column = arrow_features(df, features)
    return size(
        column["values"]
        if isinstance(df.schema[features].dataType, VectorUDT)
        else column
    )


@contextmanager
def training_set(
    df: DataFrame,
    features: str,
    ids: Sequence[str],
    label: str | None = None,
    views: Sequence[FoldView] = (FoldView(),),
    block_rows: int = BLOCK_ROWS,
) -> Iterator[TrainingSet]:
    """Pack ``df`` into blocks, bounded by both row count and value count, for the given views.

    ``features`` is an array or vector column, and the ``ids`` columns identify a row. Views that hold out
    a fold require a ``fold`` column, and multiple sources require a ``source`` column.
    """
    n_sources = max(view.source for view in views) + 1
    training_df = df.select(
        xxhash64(*ids).alias("ticket"),
        arrow_features(df, features).alias("features"),
        (col(label) if label else lit(0)).alias("label"),
        *(["fold"] if any(view.fold is not None for view in views) else []),
        *(["source"] if n_sources > 1 else []),
    )
    if isinstance(df.schema[features].dataType, VectorUDT):
        n_stored = size("features.values")
        width = coalesce("features.size", n_stored)
    else:
        n_stored = width = size("features")

    with cached(training_df):
        agg_exprs = (
            count("*").alias("n_rows"),
            F.sum(n_stored).alias("n_values"),
            F.max(width).alias("width"),
        )
        summary = collect_bounded(
            training_df.groupBy("label").agg(*agg_exprs), MAX_CLASSES, "classes"
        )
        classes = _validate_classes([row.label for row in summary])
        n_blocks = sum(
            max(row.n_rows / block_rows, row.n_values / BLOCK_VALUES) for row in summary
        )
        indexed_df = training_df.withColumn(
            "label", class_index(training_df, "label", classes)
        )
        n_shards = max(2, math.ceil(max(n_blocks, MIN_BLOCKS) / n_sources))
        with packed(
            indexed_df, n_shards, n_sources, math.ceil(len(views) / n_sources)
        ) as blocks:
            training_df.unpersist()
            yield TrainingSet(
                blocks,
                max(row.width for row in summary),
                classes,
                sum(row.n_rows for row in summary),
            )


def infer_feature_width(df: DataFrame, describe: RowTransform, features: str) -> int:
    """Return the length of the ``features`` array that ``describe`` adds to every row, or 0 if ``df`` is empty."""
    sample_rows = describe(df.limit(1)).select(size(features)).collect()
    return sample_rows[0][0] if sample_rows else 0


@contextmanager
def described_set(
    df: DataFrame,
    describe: RowTransform,
    features: str,
    ids: Sequence[str],
    label: str | None = None,
    views: Sequence[FoldView] = (FoldView(),),
    block_rows: int = BLOCK_ROWS,
) -> Iterator[TrainingSet]:
    """Build a single-source ``training_set`` whose fixed-length ``features`` arrays are computed by ``describe``.

    Features are computed after the raw rows are shuffled, so the blocks hold the only copy of them.
    """
    width = infer_feature_width(df, describe, features)
    fold_cols = ["fold"] * any(view.fold is not None for view in views)
    training_df = df.withColumns(
        {"ticket": xxhash64(*ids), "_label": col(label) if label else lit(0)}
    )
    classes, n_rows = get_classes_and_row_count(training_df, "_label")

    def add_features(shuffled_df: DataFrame) -> DataFrame:
        label_index = class_index(training_df, "_label", classes).alias("label")
        return describe(shuffled_df).select(
            "ticket", col(features).alias("features"), label_index, *fold_cols, "_block"
        )

    n_shards = math.ceil(
        max(n_rows / block_rows, n_rows * width / BLOCK_VALUES, MIN_BLOCKS)
    )
    with packed(
        training_df, n_shards, max_lanes=len(views), widen=add_features
    ) as blocks:
        yield TrainingSet(blocks, width, classes, n_rows)
