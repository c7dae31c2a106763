"""Token ids in raw binary shards, with a minimal perfect hash index from document keys to their locations.

A store is a directory with the following layout. All numbers are little-endian.

- ``ids/*.bin``: raw 16-bit or 32-bit token ids. Documents are concatenated in key order.
- ``ids/*.off``: 64-bit start offsets of the shard's documents, followed by the end offset of the last one.
- ``index/*.idx``: one index partition: a pilot per key, then a slot per key holding its fingerprint,
  the global position of its first document and its document count.
- ``catalog``: a Parquet table of keys and document locations, used to build the index.
- ``manifest.json``: the token id dtype and the committed files. It is written last.

Each task attempt writes to a unique file name and only committed attempts are listed in the manifest, so
a failed or retried task can't corrupt a store. Tasks open files through ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from featureloom.functions.values import named
from featureloom.llm.batches import (
    SLICE_BYTES,
    iter_key_groups,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    slices,
)
from featureloom.llm.perfect_hash import find_pilots, hash_to_buckets, hash_to_slots
from featureloom.llm.shards import group_by_shard, compute_num_shards
from featureloom.llm.tokenizing import TextEncoder
from featureloom.runtime import collect_bounded, cores, get_task_count
from featureloom.sources import files
from featureloom.sources.outputs import Outputs

PILOT = np.dtype("<i4")
SLOT = np.dtype([("fingerprint", "<u8"), ("first", "<i8"), ("documents", "<i8")])
OFFSET = np.dtype("<i8")

# Maximum number of shards, and of index files, in a manifest.
MAX_FILES = 2_000_000
# Must match the seed used by Spark's xxhash64.
HASH_SEED = 42


def _key_hashes(key: Column) -> list[Column]:
    """Return two independent hashes of the key as a string: one picks its slot, the other detects unknown keys."""
    hash_prefixes = {"key_hash": "k", "fingerprint": "f"}
    return [
        xxhash64(concat_ws(":", lit(prefix), key.cast("string"))).alias(name)
        for name, prefix in hash_prefixes.items()
    ]


def _local_hash(prefix: str, key: int | str | None) -> np.ndarray:
    text = prefix if key is None else f"{prefix}:{key}"
    return np.array([xxhash.xxh64_intdigest(text.encode(), HASH_SEED)], np.uint64)


def _index_part(num_parts: int) -> Column:
    return pmod("fingerprint", lit(num_parts)).cast("int")


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _resolve_path(folder: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(folder)
    return file_system, f"{root}/{name}"


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, positions: np.ndarray
) -> np.ndarray:
    """Fetch the records at ``positions`` from the array at byte ``base_offset``, using a single range read."""
    start = int(positions.min())
    stop = int(positions.max()) + 1
    buffer = file.read_at(
        (stop - start) * dtype.itemsize, base_offset + start * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[positions - start]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Shards are ``(name, n_docs, n_tokens)``; index partitions are ``(file, n_keys)``."""

    folder: str
    dtype: str
    shards: list[tuple[str | None, int, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open the store in ``folder`` by reading its manifest."""
        manifest = files.read_json(spark, f"{folder}/manifest.json")
        return cls(**manifest | {"folder": files.qualify_path(spark, folder)})

    def get(self, key: int | str | None) -> list[np.ndarray]:
        """Return the token ids of each document with ``key``, if any. A single document costs four small reads."""
        key_hash = _local_hash("k", key)
        fingerprint = _local_hash("f", key)
        _, *ranges = self._find(
            int(fingerprint.view(np.int64)[0]) % len(self.parts), key_hash, fingerprint
        )
        return [
            ids
            for shard, row, n in zip(*ranges)
            for _, ids in self._documents(shard, np.arange(row, row + n))
        ]

    def read(self, keys_df: DataFrame, key_col: str = "key") -> DataFrame:
        """Look up the distinct keys in the index and fetch their documents. Unknown keys are dropped.

        Returns ``key``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers.
        """
        spark = keys_df.sparkSession
        lookup_df = (
            keys_df.select(named(key_col).alias("key"))
            .distinct()
            .select("key", *_key_hashes(col("key")))
        )
        key_type = lookup_df.schema["key"].dataType.simpleString()

        def locate_documents(table: pa.Table) -> pa.Table:
            hashes = _to_uint64(table["key_hash"]), _to_uint64(table["fingerprint"])
            key_indices, shard, row, n = self._find(table["part"][0].as_py(), *hashes)
            return pa.table(
                {
                    "key": table["key"].take(key_indices),
                    "shard": shard.astype(np.int32),
                    "row": row,
                    "n": n,
                }
            )

        def fetch_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ranges in iter_key_groups(batches, ["shard"]):
                keys = ranges["key"].take(lengths_to_row_indices(ranges["n"]))
                rows = concat_ranges(ranges["row"].to_numpy(), ranges["n"])
                documents = enumerate(self._documents(ranges["shard"][0].as_py(), rows))
                for _, chunk in groupby(
                    documents, key=lambda entry: entry[1][0] // SLICE_BYTES
                ):
                    indices, starts, ids = zip(
                        *(
                            (i, start, ids.astype("<u4").tobytes())
                            for i, (start, ids) in chunk
                        )
                    )
                    yield pa.record_batch(
                        {"key": keys.take(list(indices)), "start": starts, "ids": ids}
                    )

        locations = group_by_shard(
            lookup_df.withColumn("part", _index_part(len(self.parts))),
            "part",
            len(self.parts),
        )
        locations = locations.applyInArrow(
            locate_documents, f"key {key_type}, shard int, row long, n long"
        )
        sorted_df = locations.repartitionById(
            get_task_count(spark, len(self.shards)), "shard"
        )
        sorted_df = sorted_df.sortWithinPartitions("shard", "row")
        documents_df = sorted_df.mapInArrow(
            fetch_documents, f"key {key_type}, start long, ids binary"
        )
        return documents_df.selectExpr(
            "key", "start", "octet_length(ids) DIV 4 AS n_tokens", "ids"
        )

    @cached_property
    def _shard_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """The global document offset and token offset of each shard."""
        _, doc_counts, token_counts = zip(*self.shards)
        return lengths_to_offsets(doc_counts), lengths_to_offsets(token_counts)

    def _find(
        self, part: int, key_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Look up keys in one index partition. Return their document ranges: key index, shard, first row, count."""
        (name, n_keys), matched, slots = (
            self.parts[part],
            np.empty(0, np.int64),
            np.empty(0, SLOT),
        )
        if n_keys:
            with _open(self.folder, name) as file:
                pilots = _read_records(
                    file, 0, PILOT, hash_to_buckets(key_hashes, n_keys)
                )
                slots = _read_records(
                    file,
                    n_keys * PILOT.itemsize,
                    SLOT,
                    hash_to_slots(key_hashes, pilots, n_keys),
                )
            matched = np.flatnonzero(slots["fingerprint"] == fingerprints)

        starts, first = self._shard_starts[0], slots["first"][matched]
        stop = first + slots["documents"][matched]
        first_shard = np.searchsorted(starts, first, "right") - 1
        stop_shard = np.searchsorted(starts, stop)
        match_idx = lengths_to_row_indices(stop_shard - first_shard)
        shard = concat_ranges(first_shard, stop_shard - first_shard)
        first, stop = np.maximum(first[match_idx], starts[shard]), np.minimum(
            stop[match_idx], starts[shard + 1]
        )
        return tuple(
            column[stop > first]
            for column in (
                matched[match_idx],
                shard,
                first - starts[shard],
                stop - first,
            )
        )

    def _documents(
        self, shard: int, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the global token offset and the token ids of each requested document in a shard."""
        name = self.shards[shard][0]
        width = np.dtype(self.dtype).itemsize
        shard_offset = int(self._shard_starts[1][shard])
        with _open(self.folder, f"{name}.off") as file:
            extents = _read_records(file, 0, OFFSET, rows[:, None] + np.arange(2))
        with _open(self.folder, f"{name}.bin") as file:
            for start, stop in extents.tolist():
                yield shard_offset + start, np.frombuffer(
                    file.read_at((stop - start) * width, start * width), self.dtype
                )


def _write_shards(
    df: DataFrame, folder: str, encoder: TextEncoder, num_shards: int
) -> DataFrame:
    """Range-partition by key, stream each partition's token ids to a shard, and return the document locations."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"ids/{first_batch['shard'][0].as_py():07d}-{uuid.uuid4().hex[:12]}"
        lengths = []
        with _open_output_stream(folder, f"{name}.bin") as file:
            for batch in chain([first_batch], batches):
                for ids, counts in map(encoder.encode, slices(batch["text"])):
                    file.write(ids.tobytes())
                    lengths += counts.tolist()
                rows = np.arange(len(lengths) - len(batch), len(lengths))
                columns = [
                    batch["key"],
                    batch["shard"],
                    pa.repeat(name, len(batch)),
                    rows,
                    lengths[rows[0] :],
                ]
                yield pa.record_batch(
                    columns, names=["key", "shard", "name", "row", "length"]
                )
        with _open_output_stream(folder, f"{name}.off") as file:
            file.write(lengths_to_offsets(lengths).astype(OFFSET).tobytes())

    sort_cols = ["key", "content", "row"]
    sorted_df = df.withColumns(
        {"content": xxhash64("text"), "row": monotonically_increasing_id()}
    )
    sorted_df = sorted_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    schema = f"key {df.schema['key'].dataType.simpleString()}, shard int, name string, row long, length long"
    return sorted_df.select(
        "key", "text", spark_partition_id().alias("shard")
    ).mapInArrow(write_shard, schema)


def _write_index(
    catalog: DataFrame, folder: str, shard_starts: np.ndarray, num_parts: int
) -> DataFrame:
    """Build and write a perfect hash table for each index partition, and return ``(part, file, keys)``.

    Documents with the same key are contiguous, so a single slot covers any number of them.
    """

    def write_partition(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        key_hashes = _to_uint64(table["key_hash"])
        n_keys = len(table)
        pilots = find_pilots(key_hashes)
        slots = np.zeros(n_keys, SLOT)
        slot_indices = hash_to_slots(
            key_hashes, pilots[hash_to_buckets(key_hashes, n_keys)], n_keys
        )
        slots["fingerprint"][slot_indices] = _to_uint64(table["fingerprint"])
        slots["first"][slot_indices] = (
            shard_starts[table["shard"].to_numpy()] + table["row"].to_numpy()
        )
        slots["documents"][slot_indices] = table["documents"].to_numpy()

        name = f"index/{part:07d}-{uuid.uuid4().hex[:12]}.idx"
        with _open_output_stream(folder, name) as file:
            file.write(pilots.astype(PILOT).tobytes() + slots.tobytes())
        return pa.table({"part": [part], "file": [name], "keys": [n_keys]})

    keys_df = catalog.groupBy("key").agg(
        F.min(struct("shard", "row")).alias("first"), count("*").alias("documents")
    )
    hashed_df = keys_df.select(
        "first.*", "documents", *_key_hashes(col("key"))
    ).withColumn("part", _index_part(num_parts))
    return group_by_shard(hashed_df, "part", num_parts).applyInArrow(
        write_partition, "part long, file string, keys long"
    )


def _collect_file_listing(listing: DataFrame, min_entries: int) -> list[tuple]:
    """Collect a file listing into a list indexed by its first column. Gaps get a ``None`` name and zero counts."""
    entries = {row[0]: row[1:] for row in collect_bounded(listing, MAX_FILES, "files")}
    placeholder = (None, *(0 for _ in listing.columns[2:]))
    return [
        entries.get(i, placeholder)
        for i in range(max(min_entries, max(entries, default=0) + 1))
    ]


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 32 << 20,
    part_keys: int = 1 << 16,
) -> TokenStore:
    """Tokenize each document in full and write a store to a new ``folder``. Keys must be integers or strings.

    Each shard covers about ``shard_bytes`` of text and each index partition about ``part_keys`` keys. The text
    is shuffled once, to sort by key. Each row is one document. Null text is treated as empty and yields only
    the end token; null is a valid key and sorts first. Rows with duplicate keys are stored contiguously and
    are all returned by a lookup. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    uri = files.qualify_path(spark, folder)
    texts_df = docs.select(
        named(key_col).alias("key"), coalesce(named(text_col), lit("")).alias("text")
    )
    n_rows, n_bytes = texts_df.agg(count("*"), F.sum(octet_length("text"))).first()
    num_shards = max(compute_num_shards(n_bytes, shard_bytes), cores(spark))
    num_parts = compute_num_shards(n_rows, part_keys)

    catalog = Outputs(spark, folder).write(
        "catalog", _write_shards(texts_df, uri, encoder, num_shards)
    )
    shard_files = _collect_file_listing(
        catalog.groupBy("shard", "name").agg(count("*"), F.sum("length")), 1
    )
    index = _write_index(
        catalog,
        uri,
        lengths_to_offsets([n_docs for _, n_docs, _ in shard_files]),
        num_parts,
    )
    store = TokenStore(
        uri, encoder.dtype, shard_files, _collect_file_listing(index, num_parts)
    )
    files.write_json(spark, f"{folder}/manifest.json", asdict(store))
    return store
