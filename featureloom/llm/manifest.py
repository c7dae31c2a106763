"""Merkle tree manifests for datasets, with one root digest and a compact inclusion proof for every row.

Each group of rows, such as a source, has its own tree, and their roots (*subroots*) are the leaves of a
top-level tree. Trees are split into *blocks*: aligned subtrees of bounded height, each built by one task and
stored as one array in the van Emde Boas layout (Prokop, 1999). The roots of one *tier* of blocks are the
leaves of the next, so a large group is distributed across many tasks, each processing one block at a time.

A manifest is a directory containing the Parquet tables ``entries``, ``tier-0``, ``tier-1`` and so on, plus
``manifest.json``, which is written last. Digests are SHA-256, and a node hashes its children's hex digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from featureloom.functions.values import ColumnOrName, as_column, named
from featureloom.llm.batches import pack_rows, unpack_rows
from featureloom.operators.ordering import with_position
from featureloom.runtime import materialize, get_task_count
from featureloom.sources import files
from featureloom.sources.outputs import Outputs

DIGEST_BYTES = 32
MAX_BLOCK_LEAVES = 1 << 18

# One entry per level from leaf to root, with the concatenated hex digests of the left and right siblings.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class BlockLayout:
    """The van Emde Boas array layout of a tree. The root has depth 0 and the leaves have depth ``height``.

    The top half of the levels is stored first, followed by each subtree below it, and the layout is applied
    recursively. A root-to-leaf path therefore touches few regions of the array, for any page or cache line size.
    """

    arity: int
    height: int

    @classmethod
    def holding(cls, n_leaves: int, arity: int) -> BlockLayout:
        """Return the minimum-height layout that fits ``n_leaves``."""
        return cls(
            arity,
            next(height for height in range(n_leaves) if arity**height >= n_leaves),
        )

    def address(self, depth: int, index: np.ndarray) -> np.ndarray:
        """Return the array offsets of nodes at ``depth``, given their left-to-right ``index``."""
        levels = self.height + 1
        offsets = np.zeros_like(index)
        while levels > 1:
            top_levels = levels // 2
            if depth < top_levels:
                levels = top_levels
            else:
                depth = depth - top_levels
                levels = levels - top_levels
                subtree, index = np.divmod(index, self.arity**depth)
                offsets += self._nodes_in(top_levels) + subtree * self._nodes_in(levels)
        return offsets

    def build(self, leaves: np.ndarray) -> np.ndarray:
        """Build the node array from leaf digests, one per row. Leaves fill from the left, and the last ends the array."""
        offsets = self.address(self.height, np.arange(len(leaves)))
        nodes = np.zeros((offsets[-1] + 1, DIGEST_BYTES), np.uint8)
        nodes[offsets], stride = leaves, 2 * DIGEST_BYTES * self.arity
        for depth in reversed(range(self.height)):
            children = _to_hex(nodes[offsets])
            digests = [
                hashlib.sha256(children[i : i + stride]).digest()
                for i in range(0, len(children), stride)
            ]
            offsets = self.address(depth, np.arange(len(digests)))
            nodes[offsets] = _to_digest_matrix(b"".join(digests))
        return nodes

    def siblings(
        self, n_leaves: int, leaf_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sibling group offsets and masks for the left and right siblings, by leaf and level (bottom-up)."""
        shape = len(leaf_indices), self.height, self.arity
        offsets = np.empty(shape, int)
        is_left = np.empty(shape, bool)
        is_right = np.empty(shape, bool)
        for level in range(self.height):
            node_idx = leaf_indices[:, None] // self.arity**level
            last_idx = (n_leaves - 1) // self.arity**level
            sibling_idx = node_idx - node_idx % self.arity + np.arange(self.arity)
            offsets[:, level] = self.address(self.height - level, sibling_idx)
            is_left[:, level], is_right[:, level] = sibling_idx < node_idx, (
                node_idx < sibling_idx
            ) & (sibling_idx <= last_idx)
        return offsets, is_left, is_right

    def _nodes_in(self, levels: int) -> int:
        return (self.arity**levels - 1) // (self.arity - 1)


def _to_hex(digests: np.ndarray) -> bytes:
    return digests.tobytes().hex().encode()


def _to_digest_matrix(buffer: bytes | pa.Buffer | np.ndarray) -> np.ndarray:
    return np.frombuffer(buffer, np.uint8).reshape(-1, DIGEST_BYTES)


def leaf_digest(fields: Sequence[ColumnOrName]) -> Column:
    """Return a row's SHA-256 digest, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (as_column(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root digest from a leaf and its inclusion proof. Verifying it requires only the trusted root."""
    return aggregate(
        as_column(proof),
        as_column(leaf),
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. The first ``group_tiers`` tiers produce the subroots; ``root`` is None if it has no rows."""

    tables: Outputs
    fields: list[str]
    arity: int
    block_leaves: int
    group_tiers: int
    tiers: int
    n_rows: int
    root: str | None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest from the directory at ``path``."""
        return cls(
            Outputs(spark, path), **files.read_json(spark, f"{path}/manifest.json")
        )

    def entries(self) -> DataFrame:
        """Return each row's ``group``, ``key``, ``leaf`` digest and ``position`` within its group."""
        return self.tables.read("entries").drop("group_rows")

    def with_proofs(self, entries_df: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to a subset of :meth:`entries`, preserving any extra columns."""
        return self._with_proofs(entries_df, 0)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each distinct row against the root, returning its ``leaf``, ``key`` and ``verified`` flag.

        Modified or unknown rows have no entry, so their key is null. If the manifest is corrupt, rows with
        affected proofs fail verification.
        """
        leaves_df = df.select(leaf_digest(self.fields).alias("leaf")).distinct()
        proofs_df = self.with_proofs(
            self.entries().join(leaves_df, "leaf", "left_semi")
        )
        results_df = proofs_df.groupBy("leaf", "key").agg(
            bool_or(compute_root_from_proof("leaf", "proof") == self.root).alias(
                "verified"
            )
        )
        return leaves_df.join(results_df, "leaf", "left").na.fill(False, ["verified"])

    def _with_proofs(self, leaves_df: DataFrame, tier: int) -> DataFrame:
        """Build proofs recursively from each leaf's siblings within its block, followed by the block root's proof."""
        if tier == self.tiers:
            return leaves_df.withColumns(
                {
                    "subroot": lit(None).cast("string"),
                    "proof": array().cast(PROOF_SCHEMA),
                }
            )
        blocks_df = self._with_proofs(
            self.tables.read(f"tier-{tier}").drop("nodes"), tier + 1
        )
        subroot_col = "leaf" if tier == self.group_tiers - 1 else "subroot"
        blocks_df = blocks_df.select(
            "block", "height", "n_leaves", col(subroot_col).alias("subroot"), "proof"
        )
        blocks_df = blocks_df.join(
            self.tables.read(f"tier-{tier}").select("block", "nodes"), "block"
        )
        arity = self.arity
        block_leaves = self.block_leaves

        def build_proofs(requests: pa.Table, block: pa.Table) -> pa.Table:
            layout = BlockLayout(arity, block["height"][0].as_py())
            nodes = _to_digest_matrix(block["nodes"][0].as_buffer())
            offsets, *sibling_masks = layout.siblings(
                block["n_leaves"][0].as_py(), requests["slot"].to_numpy()
            )
            sibling_digests = [
                pack_rows(
                    _to_digest_matrix(_to_hex(nodes[offsets[mask]])),
                    2 * DIGEST_BYTES * mask.sum(axis=2).ravel(),
                )
                for mask in sibling_masks
            ]
            block_steps = pa.StructArray.from_arrays(
                [digests.cast(pa.string()) for digests in sibling_digests],
                ["left", "right"],
            )
            parent_steps = block["proof"][0].values.cast(block_steps.type)
            n_requests = len(requests)
            parent_indices = np.tile(
                len(block_steps) + np.arange(len(parent_steps)), (n_requests, 1)
            )
            step_indices = (
                np.arange(len(block_steps)).reshape(n_requests, layout.height),
                parent_indices,
            )
            proofs = pa.ListArray.from_arrays(
                np.arange(n_requests + 1, dtype=np.int32)
                * (layout.height + len(parent_steps)),
                pa.concat_arrays([block_steps, parent_steps]).take(
                    np.hstack(step_indices).ravel()
                ),
            )
            return pa.table(
                {
                    "row": requests["row"],
                    "subroot": pa.repeat(block["subroot"][0], n_requests),
                    "proof": proofs,
                }
            )

        row_struct = struct(
            *(
                named(name)
                for name in leaves_df.columns
                if name not in ("subroot", "proof")
            )
        ).alias("row")
        requests_df = leaves_df.select(
            _block_key(block_leaves),
            (col("position") % block_leaves).alias("slot"),
            row_struct,
        )
        schema = (
            requests_df.select("row").schema.toNullable().toDDL()
            + f", subroot string, proof {PROOF_SCHEMA}"
        )
        n_partitions = get_task_count(
            leaves_df.sparkSession, self.n_rows // block_leaves ** (tier + 1) + 1
        )
        grouped = [
            df.repartition(n_partitions, "block").groupBy("block")
            for df in (requests_df, blocks_df)
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(build_proofs, schema)
            .select("row.*", "subroot", "proof")
        )


def _block_key(block_leaves: int) -> Column:
    """Return a leaf's block key: ``<block index>:<group>``, or just the index if the group is null."""
    return concat_ws(":", expr(f"position DIV {block_leaves}"), "group").alias("block")


def _build_blocks(leaves_df: DataFrame, arity: int, block_leaves: int) -> DataFrame:
    """Build blocks from leaves with ``position`` and ``group_rows`` columns. Each block is a leaf of the next tier."""

    def build_block(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        (first_leaf,) = leaves.slice(0, 1).to_pylist()
        layout = BlockLayout.holding(min(first_leaf["group_rows"], block_leaves), arity)
        nodes = layout.build(
            _to_digest_matrix(unpack_rows(leaves["digest"], np.uint8)[0])
        )
        return pa.table(
            {
                "block": leaves["block"][:1],
                "height": [layout.height],
                "n_leaves": [len(leaves)],
                "nodes": [nodes.tobytes()],
                "group": leaves["group"][:1],
                "leaf": [nodes[0].tobytes().hex()],
                "position": [first_leaf["position"] // block_leaves],
                "group_rows": [-(-first_leaf["group_rows"] // block_leaves)],
            }
        )

    keyed_df = leaves_df.select(
        _block_key(block_leaves),
        "group",
        "position",
        "group_rows",
        unhex("leaf").alias("digest"),
    )
    schema = """block string, height long, n_leaves long, nodes binary,
        `group` string, leaf string, position long, group_rows long"""
    return keyed_df.groupBy("block").applyInArrow(build_block, schema)


def write_manifest(
    df: DataFrame,
    path: str,
    fields: Sequence[str],
    *,
    key_col: str = "doc_id",
    group_col: str = "source",
    arity: int = 3,
    block_height: int = 8,
) -> Manifest:
    """Write a manifest covering ``fields`` of every row to a new directory at ``path``. Only digests are shuffled.

    Leaves are sorted by key within each group. Each chunk of ``arity`` nodes, including a partial last chunk, is
    hashed into a parent until only the subroot remains, so a single leaf is its own subroot. Subroots are combined
    into the root the same way, in byte order of group name. ``block_height`` bounds task size and affects no digest.

    Null groups and keys are valid and sort first. Null and empty fields hash differently, and text is never
    truncated. Every row becomes a leaf, including duplicates, and rows with the same key are sorted by
    digest. Other columns are ignored, and empty input produces a manifest with no root.
    """
    if (
        arity < 2
        or block_height < 1
        or (block_leaves := arity**block_height) > MAX_BLOCK_LEAVES
    ):
        raise ValueError(
            f"a block needs an arity of 2 or more and from 2 to {MAX_BLOCK_LEAVES:,} leaves"
        )
    tables, tiers = Outputs(df.sparkSession, path), []

    def reduce_to_roots(leaves_df: DataFrame) -> DataFrame:
        """Write tiers until each group is one block, and return those blocks as the leaves of a single null group."""
        (max_group_size,) = leaves_df.agg(F.max("group_rows")).first()
        while (max_group_size := -(-(max_group_size or 1) // block_leaves)) > 1:
            tiers.append(
                leaves_df := tables.write(
                    f"tier-{len(tiers)}", _build_blocks(leaves_df, arity, block_leaves)
                )
            )
        roots_df = with_position(
            _build_blocks(leaves_df, arity, block_leaves).drop(
                "position", "group_rows"
            ),
            ["group"],
        )
        tiers.append(
            tables.write(
                f"tier-{len(tiers)}",
                roots_df.withColumn("group", lit(None).cast("string")),
            )
        )
        return tiers[-1]

    group = named(group_col).cast("string").alias("group")
    key = named(key_col).alias("key")
    leaves_df = materialize(df.select(group, key, leaf_digest(fields).alias("leaf")))
    entries_df = tables.write(
        "entries", with_position(leaves_df, ["key", "leaf"], ["group"])
    )
    subroots_df = reduce_to_roots(entries_df)
    group_tiers = len(tiers)
    root_row = reduce_to_roots(subroots_df).select("leaf").first()
    tree_shape = {
        "arity": arity,
        "block_leaves": block_leaves,
        "group_tiers": group_tiers,
        "tiers": len(tiers),
    }
    metadata = {
        "fields": list(fields),
        **tree_shape,
        "n_rows": entries_df.count(),
        "root": root_row and root_row.leaf,
    }
    files.write_json(df.sparkSession, f"{path}/manifest.json", metadata)
    return Manifest(tables, **metadata)
