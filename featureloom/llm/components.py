"""Connected components from verified pairs, without materializing a row per pair.

Rows with identical content form one *node*, identified by a hash of that content. After verifying
pairs, a task emits one summary row per node: its link count and the root of its component in the
task's local graph. A dense cluster therefore needs only one row per member.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from featureloom.runtime import materialize

LINK_SUMMARY_SCHEMA = "node binary, root binary, links long"

# Spread a node's duplicates over up to this many salt values to avoid skew when joining in their component.
SALT_BUCKETS = 1024


def hash_to_node_id(content: Column) -> Column:
    """Return the node id for a string: the first 128 bits of its SHA-256."""
    return unhex(substring(sha2(content, 256), 1, 32))


def _salt() -> Column:
    return pmod(xxhash64("id"), lit(SALT_BUCKETS)).cast("short")


def node_aggregates() -> list[Column]:
    """Return the per-node aggregates required by ``assign_components``. Input rows must have an ``id`` column."""
    return [
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        collect_set(_salt()).alias("salts"),
    ]


def _find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def summarize_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize links given as row indices into ``batch``, which must have ``node`` and ``copies`` columns."""
    copies = batch["copies"].to_numpy()
    n_rows = len(batch)
    degrees = (
        np.bincount(left, copies[right], n_rows)
        + np.bincount(right, copies[left], n_rows)
    ).astype(np.int64)
    linked_rows = np.flatnonzero(degrees)
    roots = _find_local_roots(left, right, n_rows)[linked_rows]
    return pa.record_batch(
        {
            "node": batch["node"].take(linked_rows),
            "root": batch["node"].take(roots),
            "links": degrees[linked_rows],
        }
    )


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of lowest random rank within two hops."""

    def with_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_ranks = materialize(
        symmetric_edges.groupBy("b").agg(
            F.min(least(with_rank("a"), with_rank("b"))).alias("best")
        )
    )
    return materialize(
        symmetric_edges.join(min_ranks, "b")
        .groupBy("a")
        .agg(F.min("best")["node"])
        .toDF("node", "label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the nodes of a two-column edge list; connected nodes share a label.

    Local contraction (Łącki et al., 2018) takes a logarithmic number of steps, even on chains. Join
    inputs are materialized so adaptive execution can handle skew from high-degree nodes. Self-loops are ignored.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return materialize(ordered.distinct())

    def compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
        joined = earlier_labels.join(
            later_labels.toDF("label", "final"), "label", "left"
        )
        return joined.select("node", coalesce("final", "label").alias("label"))

    edges = normalize_edges(edges.toDF("a", "b"))
    labels_by_step = []
    while not edges.isEmpty():
        labels_by_step.append(
            labels := _compute_contraction_labels(edges, len(labels_by_step))
        )
        relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
            labels.toDF("b", "new_b"), "b"
        )
        edges = normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
    return (
        reduce(compose_labels, reversed(labels_by_step))
        if labels_by_step
        else edges.toDF("node", "label")
    )


def assign_components(
    members: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and the node's columns to each member row.

    ``members`` has ``id`` and ``node``. ``nodes`` has ``node`` and the ``node_aggregates`` columns, and excludes
    nodes that cannot link to anything, even their own duplicates. Each node is replicated only for the salts
    its members use, so large duplicate groups are spread over many tasks at no extra cost for unique rows.
    """
    summaries = materialize(summaries)
    labels = connected_components(summaries.select("node", "root"))
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(
        nodes.select("node", "first_id").join(degrees, "node").join(labels, "node")
    )
    min_ids = materialize(
        linked.groupBy("label").agg(F.min("first_id").alias("least_id"))
    )
    components = materialize(
        nodes.join(
            linked.join(min_ids, "label").select("node", "links", "least_id"),
            "node",
            "left",
        )
    )
    salted = components.withColumn("salt", explode("salts")).drop("salts")
    enriched = (
        members.withColumn("salt", _salt())
        .join(salted, ["node", "salt"], "left")
        .drop("salt")
    )
    return enriched.withColumns(
        {
            "n_links": coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0)),
            "component_id": coalesce("least_id", "first_id", "id"),
        }
    )
