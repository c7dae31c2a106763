"""Intermediate tables stored in the shared directory between job steps, which tasks can read directly."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from featureloom.runtime import new_run_dir
from featureloom.sources import files


class ScratchSpace:
    """Numbered temporary tables in a new directory. The context manager deletes only that directory on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_run_dir(spark, name)
        self._numbers, self._paths = itertools.count(), {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def write(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``df``, clean up its shuffle files immediately, and read it back.

        Spark would otherwise keep them until the next garbage collection, so large iterative jobs could fill the disks.
        """
        path = f"{self._folder}/{next(self._numbers):06d}"
        rdd = df._jdf.toDF().rdd()
        writer = DataFrame(
            self._spark._jsparkSession.createDataFrame(rdd, df._jdf.schema()),
            self._spark,
        ).write
        writer.option("parquet.enable.dictionary", False).parquet(
            path, compression=compression
        )
        rdd.cleanShuffleDependencies(True)
        return self._stored(path, df.schema)

    def put(self, table: pa.Table) -> DataFrame:
        """Write an in-memory Arrow table and read it back as a DataFrame."""
        path = f"{self._folder}/{next(self._numbers):06d}"
        file_system, folder = pyarrow.fs.FileSystem.from_uri(
            files.qualify_path(self._spark, path)
        )
        file_system.create_dir(folder)
        options = {
            "compression": "none",
            "use_dictionary": False,
            "write_statistics": False,
            "row_group_size": 16,
        }
        pq.write_table(
            table, f"{folder}/part-0.parquet", filesystem=file_system, **options
        )
        return self._stored(path, from_arrow_schema(table.schema))

    def mounted_folder(self) -> str | None:
        """Create a directory whose files tasks can memory-map, or return None if shared storage is not mounted."""
        uri = files.qualify_path(
            self._spark, f"{self._folder}/{next(self._numbers):06d}"
        )
        if not uri.startswith("file:") or not can_read_in_tasks([uri]):
            return None
        file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
        file_system.create_dir(folder)
        return folder

    def union(self, stored_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union tables returned by ``write`` using a single scan."""
        return self._spark.read.schema(stored_dfs[0].schema).parquet(
            *map(self._paths.get, stored_dfs)
        )

    def drop(self, stored_df: DataFrame) -> None:
        """Delete a table returned by ``write``."""
        self._remove(self._paths.pop(stored_df))

    def _stored(self, path: str, schema: StructType) -> DataFrame:
        stored_df = self._spark.read.schema(schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def can_read_in_tasks(uris: Sequence[str]) -> bool:
    """Return whether PyArrow supports the file system of ``uris``. Only the first URI is checked."""
    try:
        return all(pyarrow.fs.FileSystem.from_uri(uri) for uri in uris[:1])
    except (pa.ArrowException, OSError):
        return False


def iter_parquet_rows(
    uris: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[pa.Scalar, ...]]:
    """Yield rows from Parquet files one at a time using PyArrow, bypassing Spark."""
    for file_system, path in map(pyarrow.fs.FileSystem.from_uri, uris):
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(1, columns=list(columns), use_threads=False):
                yield tuple(batch[name][0] for name in columns)
