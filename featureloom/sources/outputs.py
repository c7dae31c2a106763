"""Manage a job's output directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featureloom.runtime import new_run_dir, run_concurrently
from featureloom.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Named Parquet tables under one directory. Existing tables are never overwritten."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None) -> Outputs:
        """Create a store at ``folder``, defaulting to a new run directory under the shared directory."""
        store = cls(
            spark, str(folder).rstrip("/") if folder else new_run_dir(spark, "run")
        )
        log.info("writing to %s", store.folder)
        return store

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Outputs:
        """Return a store for the subdirectory ``name``."""
        return Outputs(self.spark, self.path(name))

    def draft(self) -> str:
        """Return a unique hidden path for staging an output until it is committed."""
        return self.path(f"_draft-{uuid.uuid4().hex}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but commit atomically and reuse the table if a previous run wrote it."""
        return self.spark.read.schema(df.schema).parquet(
            self.save_once(name, df.write.parquet)
        )

    def save_once(self, name: str, save_fn: Callable[[str], object]) -> str:
        """Return an output's path. If the output is missing, first stage it with ``save_fn`` and commit it."""
        if not files.exists(self.spark, self.path(name)):
            save_fn(staging_path := self.draft())
            files.commit_path(self.spark, staging_path, self.path(name))
        return self.path(name)

    def claim(self, name: str, provenance: str) -> None:
        """Record an output's provenance, and raise if it was started with different data or settings."""
        provenance_path = self.path(f"_origins/{name}.json")
        if not files.exists(self.spark, provenance_path):
            files.write_json(self.spark, provenance_path, provenance)
        elif files.read_json(self.spark, provenance_path) != provenance:
            raise FileExistsError(
                f"{self.path(name)} was begun with other data or settings; choose a new folder"
            )

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: tables[name].write.parquet(self.path(name)), tables
        )

    def write_parts(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Write a table partitioned by the column ``by`` in a single pass, and read it back."""
        df.write.partitionBy(by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def step(self, name: str, step_fn: Callable[[Outputs], object]) -> Outputs:
        """Run ``step_fn`` unless a previous run completed it, and return the store holding its outputs.

        Each attempt writes to its own directory and is committed only once the success marker is
        written, so an interrupted attempt needs no cleanup before a retry.
        """
        marker_path = self.path(f"{name}/finished.json")
        if not files.exists(self.spark, marker_path):
            attempt_id = f"attempt-{uuid.uuid4().hex[:12]}"
            step_fn(self.child(f"{name}/{attempt_id}"))
            files.write_json(self.spark, marker_path, {"attempt": attempt_id})
        return self.child(
            f"{name}/{files.read_json(self.spark, marker_path)['attempt']}"
        )
