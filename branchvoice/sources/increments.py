"""Fault-tolerant storage that is overwritten or appended to in numbered batches.

Each batch is written to its own folder and becomes visible only once its commit marker exists. A failed write
therefore leaves the table unchanged, and a replayed batch is detected by its batch ID.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.values import create_local_df
from branchvoice.sources import files, scratch


@dataclass(frozen=True)
class BatchFolder:
    """A folder of batches with consecutive IDs from 0. For overwrite semantics, read only :meth:`latest`."""

    spark: SparkSession
    path: str

    def batch_count(self) -> int:
        return files.count_entries(self.spark, f"{self.path}/_batches")

    def latest(self, description: str) -> str:
        """Return the path of the latest committed batch. If there is none, raise an error naming ``description``."""
        count = self.batch_count()
        if not count:
            raise files.MissingInputError(
                f"No {description} found at {self.path}: no write has finished there"
            )
        return self._folder(count - 1)

    def add(self, write_fn: Callable[[str], None], batch_id: int | None = None) -> str:
        """Call ``write_fn`` with the path for ``batch_id`` (default: the next batch), then commit the batch."""
        batch_id = self.batch_count() if batch_id is None else batch_id
        write_fn(self._folder(batch_id))
        files.write_text(self.spark, f"{self.path}/_batches/{batch_id}")
        return self._folder(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class AppendTable(BatchFolder):
    """An append-only Parquet table, read as the union of all committed batches."""

    schema: schemas.Schema

    def read(self) -> DataFrame:
        return self._scan(range(self.batch_count())).drop("batch")

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as ``batch_id`` (default: the next batch). An already committed batch is left unchanged."""
        batch_id = self.batch_count() if batch_id is None else batch_id
        if files.exists(self.spark, f"{self.path}/_batches/{batch_id}"):
            # A streaming query only commits its state when the batch is evaluated, so run it and discard the output.
            df.write.format("noop").mode("overwrite").save()
            return
        output_df = self._content(schemas.conform(df, self.schema), batch_id)
        self.add(output_df.write.mode("overwrite").parquet, batch_id)

    def _content(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    def _scan(self, batch_ids: range) -> DataFrame:
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ids:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schemas.to_ddl(schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one row per ``key``. Writes are upserts, and key comparison is null-safe.

    A batch stores only changed rows, so its cost is independent of the table size. Every ``full_every``-th batch
    compacts the table into a full snapshot instead, after which earlier batches are no longer read.
    """

    key: tuple[str, ...]
    full_every: int = 32

    def read(self) -> DataFrame:
        return self._before(self.batch_count())

    def _content(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0 or batch_id % self.full_every:
            return df
        # Checkpoint because the updates are used twice, and a micro-batch must be evaluated only once.
        return self._overlay(self._before(batch_id), scratch.checkpoint(df))

    def _before(self, batch_id: int) -> DataFrame:
        batch_ids = range(
            max(batch_id - 1, 0) // self.full_every * self.full_every, batch_id
        )
        snapshot_df = self._scan(batch_ids[:1]).drop("batch")
        if len(batch_ids) < 2:
            return snapshot_df
        updates_df = self._scan(batch_ids[1:])
        if len(batch_ids) > 2:
            latest_row = F.max_by(F.struct(*self.schema), "batch").alias("row")
            updates_df = updates_df.groupBy(*self.key).agg(latest_row).select("row.*")
        return self._overlay(snapshot_df, updates_df.select(*self.schema))

    def _overlay(self, snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in self.key
        ]
        return (
            snapshot_df.alias("old")
            .join(updates_df.alias("new"), join_condition, "left_anti")
            .unionByName(updates_df)
        )
