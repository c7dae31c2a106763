"""Test the Merkle manifest against reference trees built level by level. Rows and their corruptions are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from featureloom.llm.manifest import (
    BlockLayout,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from featureloom.llm.queries import document_manifest
from featureloom.llm.tables import DOCUMENTS
from tests.llm.support import table
from tests.support import read_records, collect_sorted_rows, stored, write_table

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def literal_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's inclusion proof as its left and right siblings at each level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, index in zip(proofs, positions):
            group_start = index - index % arity
            proof.append(
                (
                    "".join(nodes[group_start:index]),
                    "".join(nodes[index + 1 : group_start + arity]),
                )
            )
        nodes = [
            digest(*nodes[index : index + arity])
            for index in range(0, len(nodes), arity)
        ]
        positions = [index // arity for index in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the root hash and a (row, leaf, subroot, proof) tuple for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            literal_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(literal_leaf, group)), arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (row, literal_leaf(row), subroot, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


@pytest.mark.parametrize("arity", [2, 3])
def test_addresses_follow_van_emde_boas_layout(arity):
    def reference_layout(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        bottom_subtrees = (
            reference_layout(
                depth + top_levels, index * arity**top_levels + n, levels - top_levels
            )
            for n in range(arity**top_levels)
        )
        return sum(bottom_subtrees, reference_layout(depth, index, top_levels))

    for height in range(7):
        layout, nodes = BlockLayout(arity, height), reference_layout(0, 0, height + 1)
        assert [
            layout.address(depth, np.array([index]))[0] for depth, index in nodes
        ] == list(range(len(nodes)))


@pytest.mark.parametrize(("arity", "block_height"), [(3, 2), (2, 8)])
def test_proofs_match_reference_for_edge_case_rows_and_skewed_sources(
    spark, tmp_path, arity, block_height
):
    source_sizes = {
        "large": 82,
        None: 10,
        "": 9,
        "é": 1,
        "￿": 2,
        "🙂": 3,
        **{f"s{n}": 1 + n for n in range(5)},
    }
    rows = [
        (-n * 11, source, "en", n, f"text é {n}")
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [
        (None,) * 5,
        (None, None, "", 0, ""),
        rows[0],
        (0, "large", "-", None, "long text " * 100_000),
    ]
    manifest = write_manifest(
        table(spark, rows, SCHEMA),
        str(tmp_path),
        FIELDS,
        arity=arity,
        block_height=block_height,
    )
    root, expected = reference_manifest(rows, arity)
    actual = (
        manifest.with_proofs(manifest.entries())
        .withColumn("folded", compute_root_from_proof("leaf", "proof"))
        .collect()
    )
    assert Counter(
        (row.key, row.leaf, row.subroot, tuple(map(tuple, row.proof))) for row in actual
    ) == Counter((row[0], *rest) for row, *rest in expected)
    assert {row.folded for row in actual} == {manifest.root} == {root}
    assert stored(tmp_path, "tier-0")["n_leaves"].max() <= arity**block_height


def test_reopened_manifest_detects_modified_rows(spark, tmp_path):
    rows = [(n, "s", "en", 3, "a\nb") for n in range(5)]
    write_manifest(table(spark, rows, SCHEMA), str(tmp_path), FIELDS)
    rows_to_verify = [
        rows[1],
        rows[1],
        (2, "s", "en", 3, "ab"),
        (3, "s", None, 3, "a\nb"),
    ]
    result_df = Manifest.open(spark, str(tmp_path)).verify(
        table(spark, rows_to_verify, SCHEMA)
    )
    assert collect_sorted_rows(result_df, "key", "verified") == [
        (None, False),
        (None, False),
        (1, True),
    ]


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, tmp_path):
    (entry,) = document_manifest(
        spark, write_table(tmp_path, DOCUMENTS, [{"doc_id": 1}])
    ).collect()
    assert (
        entry.leaf == entry.subroot == entry.root == digest("1:1----")
        and entry.proof_sha256 == digest()
    )
    assert (
        document_manifest(
            spark, write_table(tmp_path, DOCUMENTS, []), tmp_path / "out"
        ).count()
        == 0
    )
    assert Manifest.open(spark, f"{tmp_path}/out/manifest").root is None


def test_document_manifest_verifies_every_document(spark, tiny_data):
    root, expected = reference_manifest(
        [tuple(map(row.get, FIELDS)) for row in read_records(tiny_data, DOCUMENTS)]
    )
    assert collect_sorted_rows(
        document_manifest(spark, tiny_data).where(col("verified"))
    ) == sorted(
        (row[0], leaf, subroot, root, digest(*sum(proof, ())), root, True)
        for row, leaf, subroot, proof in expected
    )
