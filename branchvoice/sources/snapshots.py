"""CSV and JSON snapshots for users and external tools. Jobs exchange data with each other as Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.csv_fields import to_text
from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.values import create_local_df
from branchvoice.sources import files

STATUSES = ("final", "progress")
PARTITION_COLUMNS = ("run_id", "status")

# Spark's defaults would truncate timestamps to milliseconds, trim strings, escape with backslashes and omit null fields.
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Without charToEscapeQuoteEscaping, the reader treats a NUL character next to a quote as an escape and drops it.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
FORMAT_OPTIONS = {
    "csv": {
        **TIMESTAMP_OPTIONS,
        **QUOTE_ESCAPE_OPTIONS,
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots of one dataset, stored at ``<folder>/<dataset>_<format>/run_id=<run>/status=<final or progress>``."""

    spark: SparkSession
    folder: str
    dataset: str
    file_format: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.dataset}_{self.file_format}"

    def save(self, df: DataFrame, status: str = "final", append: bool = False) -> None:
        """Overwrite, or ``append`` to, the snapshot of each ``run_id`` in ``df``. Do nothing if ``df`` is empty."""
        if status not in STATUSES:
            raise ValueError(
                f"A snapshot's status is one of {STATUSES}, not {status!r}"
            )
        if df.isEmpty():
            return
        output_df = df.withColumns(
            {"status": F.lit(status), "rating": nan_to_null(F.col("rating"))}
        )
        writer = output_df.write.options(
            **FORMAT_OPTIONS[self.file_format], partitionOverwriteMode="dynamic"
        ).partitionBy(*PARTITION_COLUMNS)
        writer.save(self.path, self.file_format, "append" if append else "overwrite")

    def read(self, schema: schemas.Schema) -> DataFrame:
        """Read all snapshots with their ``status``. In CSV, empty strings and missing-value markers become null."""
        data_fields = {
            name: dtype
            for name, dtype in schema.items()
            if name not in PARTITION_COLUMNS
        }
        read_schema = {**data_fields, **dict.fromkeys(PARTITION_COLUMNS, "string")}
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], {**schema, **read_schema})
        reader = self.spark.read.schema(schemas.to_ddl(read_schema)).options(
            **FORMAT_OPTIONS[self.file_format], mode="FAILFAST"
        )
        # A partition value cannot be an empty string, so Spark reads an empty run ID back as null.
        df = reader.load(self.path, self.file_format).fillna({"run_id": ""})
        if self.file_format == "csv":
            df = df.withColumns(
                {
                    name: to_text(F.col(name))
                    for name, dtype in data_fields.items()
                    if dtype == "string"
                }
            )
        return df.select(*{**schema, **read_schema})
