"""Batch and streaming readers for the input tables: collected data and word lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.sources import files
from branchvoice.sources.word_lists import WordLists

INPUT_SCHEMAS = {
    "raw_branches": schemas.RAW_BRANCHES,
    "raw_reviews": schemas.RAW_REVIEWS,
    "place_details": schemas.PLACE_DETAILS,
    "saved_pages": schemas.SAVED_PAGES,
    "export_records": schemas.EXPORT_RECORDS,
    "banks": schemas.BANKS,
    "cities": schemas.CITIES,
    "lexicon": schemas.LEXICON,
    "lemmas": schemas.LEMMAS,
    "stop_words": schemas.STOP_WORDS,
}

STREAM_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class InputTables:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, which avoids a Spark job for schema inference."""
        path = files.require_path(
            self.spark, f"{self.folder}/{table}.parquet", f"table {table}"
        )
        return self.spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[table])).parquet(
            path
        )

    def stream(self, table: str) -> DataFrame:
        """Stream the existing and new files of ``table``, with the micro-batch size scaled to the cluster."""
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(
            schemas.to_ddl(INPUT_SCHEMAS[table])
        ).option("maxBytesPerTrigger", batch_bytes)
        # The file source rejects a plain path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def word_lists(self) -> WordLists:
        return WordLists(
            self.read("lexicon"), self.read("lemmas"), self.read("stop_words")
        )
