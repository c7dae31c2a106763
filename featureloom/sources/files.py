"""Small-file utilities for any Hadoop-compatible file system. They never delete or overwrite data."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI on the file system Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(filter(_is_visible, names))


def find_data_file_name(spark: SparkSession, path: str) -> str:
    """Return the name of the first data file found at or under ``path``, without a full listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if _is_visible(name):
            return name
    raise FileNotFoundError(f"no data files in {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a staging path and renaming it."""
    staging_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    (file_system, target), (_, source) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, staging_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a single-line JSON file atomically."""
    write_bytes(spark, path, json.dumps(value).encode())
