"""Staging, analytics and star-schema tables, stored as Parquet and registered in the Spark catalog."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchvoice import schemas
from branchvoice.functions.values import create_local_df
from branchvoice.sources import files, scratch
from branchvoice.sources.increments import BatchFolder

LAYERS = ("staging", "analytics", "warehouse")


class TableSpec(NamedTuple):
    layer: str
    schema: schemas.Schema
    # Sorting each file by common filter columns enables data skipping through Parquet statistics.
    sorted_by: tuple[str, ...] = ()


TABLE_SPECS = {
    "stg_branches": TableSpec(
        "staging", schemas.STG_BRANCHES, ("bank_name", "branch_url")
    ),
    "stg_reviews": TableSpec(
        "staging",
        schemas.STG_REVIEWS,
        ("bank_name", "branch_name", "review_date_normalized"),
    ),
    "rejected_branches": TableSpec("staging", schemas.REJECTED_BRANCHES),
    "rejected_reviews": TableSpec("staging", schemas.REJECTED_REVIEWS),
    "sentiment_analysis": TableSpec("analytics", schemas.SENTIMENT_ANALYSIS),
    "topics": TableSpec("analytics", schemas.TOPICS),
    "review_topics": TableSpec("analytics", schemas.REVIEW_TOPICS),
    "dim_bank": TableSpec("warehouse", schemas.DIM_BANK),
    "dim_branch": TableSpec("warehouse", schemas.DIM_BRANCH),
    "dim_date": TableSpec("warehouse", schemas.DIM_DATE),
    "dim_sentiment": TableSpec("warehouse", schemas.DIM_SENTIMENT),
    "fact_reviews": TableSpec(
        "warehouse", schemas.FACT_REVIEWS, ("branch_id", "date_id")
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<location>/<layer>/<table>`` and registered as ``<prefix><layer>.<table>``.

    Reads are path-based, so a new session with an empty catalog can read tables written by an earlier one.
    Every write creates a new batch of the table, and readers and the catalog switch to it once it is committed.
    """

    spark: SparkSession
    location: str
    prefix: str = ""

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse under the scratch root, with a unique namespace prefix."""
        location = scratch.new_scratch_path(spark, "scratch")
        return cls(spark, location, prefix=location.rpartition("/")[2] + "_")

    def path(self, table: str) -> str:
        """Return the latest batch's absolute path. The catalog would resolve a relative one against its own folder."""
        return files.qualify_path(
            self.spark, self._batches(table).latest(f"table {table}")
        )

    def sql_name(self, table: str) -> str:
        return f"{self.prefix}{TABLE_SPECS[table].layer}.{table}"

    def create_namespaces(self, layers: tuple[str, ...] = LAYERS) -> None:
        for layer in layers:
            location = _quote_sql_string(
                files.qualify_path(self.spark, f"{self.location}/{layer}")
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )

    def exists(self, table: str) -> bool:
        return self._batches(table).batch_count() > 0

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(
            schemas.to_ddl(TABLE_SPECS[table].schema)
        ).parquet(self.path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        return (
            self.read(table)
            if self.exists(table)
            else create_local_df(self.spark, [], TABLE_SPECS[table].schema)
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df``, conformed to the declared schema, and return the stored table."""
        self._batches(table).add(
            _apply_table_layout(table, df).write.mode("overwrite").parquet
        )
        self._register(table)
        return self.read(table)

    def append(self, table: str, df: DataFrame, replace_where: Column) -> None:
        """Append ``df`` to a small table, replacing rows that match ``replace_where`` so retries are idempotent."""
        retained_df = self.read_or_empty(table).filter(~replace_where.eqNullSafe(True))
        self.replace(
            table,
            retained_df.union(schemas.conform(df, TABLE_SPECS[table].schema)).hint(
                "rebalance"
            ),
        )

    def register(self) -> None:
        """Register all stored tables in the catalog, so that a session that did not write them can query them."""
        for table in filter(self.exists, TABLE_SPECS):
            self._register(table)

    def _batches(self, table: str) -> BatchFolder:
        return BatchFolder(
            self.spark, f"{self.location}/{TABLE_SPECS[table].layer}/{table}"
        )

    def _register(self, table: str) -> None:
        catalog = self.spark.catalog
        name = self.sql_name(table)
        self.create_namespaces((TABLE_SPECS[table].layer,))
        if catalog.tableExists(name):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(self.path(table))}"
            )
            catalog.refreshTable(name)
        else:
            schema = StructType.fromDDL(schemas.to_ddl(TABLE_SPECS[table].schema))
            catalog.createTable(name, self.path(table), "parquet", schema)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _apply_table_layout(table: str, df: DataFrame) -> DataFrame:
    spec = TABLE_SPECS[table]
    df = schemas.conform(df, spec.schema)
    return df.sortWithinPartitions(*spec.sorted_by) if spec.sorted_by else df
