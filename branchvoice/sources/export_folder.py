"""Readers for the raw export files written by the collector."""

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.csv_fields import FIELD
from branchvoice.functions.dates import RUN_ID_PATTERN
from branchvoice.functions.export_names import DATASETS, infer_dataset
from branchvoice.functions.values import case_when
from branchvoice.operators.partitioning import repartition_for_sort
from branchvoice.sources import csv_records, files, scratch

cloudpickle.register_pickle_by_value(csv_records)

RECORDS_PER_BATCH = 10_000
# Match the first and last line of a well-formed multiline record.
MULTILINE_START_PATTERN = rf'\A(?:{FIELD},)*+"(?:[^"]++|"")*+\z'
MULTILINE_END_PATTERN = rf'\A(?:[^"]++|"")*+"(?:,{FIELD})*+\r?\z'


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the branch and review CSV records in ``folder`` as input for :mod:`branchvoice.operators.exports`."""

    def get_field_count(file_name: Column) -> Column:
        return case_when(
            (infer_dataset(file_name) == dataset, len(fields))
            for dataset, fields in DATASETS.items()
        )

    names = files.list_entries(
        spark, files.require_path(spark, folder, "export folder")
    )
    records = read_csv_records(
        spark,
        [f"{folder}/{name}" for name in names if name.endswith(".csv")],
        get_field_count,
    )
    return records.filter(infer_dataset(F.col("file_name")).isNotNull()).select(
        *schemas.EXPORT_RECORDS
    )


def read_csv_records(
    spark: SparkSession,
    paths: list[str],
    field_count_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read CSV records as ``record_id``, ``file_name``, ``header`` (the file's first record) and raw ``csv_text``.

    ``field_count_fn`` maps a file name to its number of fields, which defaults to that of the header. Quoted fields
    may span lines, so a record that crosses a file split boundary is reassembled with the split in which it starts.
    Record IDs are ordered by path and line.
    """

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (path, chunk_id, name, field_count), chunk_lines in groupby(
            lines, key=lambda line: line[:4]
        ):
            records, starts_file = (
                csv_records.assemble_records(
                    (line[4] for line in chunk_lines), FIELD, field_count
                ),
                chunk_id == 0,
            )
            while batch_records := list(
                islice(records, 1 if starts_file else RECORDS_PER_BATCH)
            ):
                arrays = [
                    *(
                        pa.repeat(value, len(batch_records))
                        for value in (path, name, starts_file)
                    ),
                    pa.array(batch_records),
                ]
                yield pa.record_batch(
                    arrays, ["file_path", "file_name", "starts_file", "csv_text"]
                )
                starts_file = False

    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(escaped_paths, lineSep="\n").select(
        "_metadata.file_path",
        file_name.alias("file_name"),
        (field_count_fn(file_name) if field_count_fn else F.lit(None))
        .cast("int")
        .alias("width"),
        "value",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    materialized_df = scratch.stored(lines)
    chunked_df = repartition_for_sort(
        _assign_line_chunks(materialized_df),
        materialized_df.count(),
        "file_path",
        "piece",
        by_range=True,
    )
    sorted_df = chunked_df.sortWithinPartitions(
        "file_path", "piece", "split", "position"
    ).drop("split", "position")
    assembled_df = sorted_df.mapInArrow(
        assemble_partition,
        "file_path string, file_name string, starts_file boolean, csv_text string",
    )
    records_df = scratch.stored(
        assembled_df.withColumn("record_id", F.monotonically_increasing_id())
    )
    headers_df = records_df.filter("starts_file").select(
        "file_path", F.col("csv_text").alias("header")
    )
    return records_df.join(F.broadcast(headers_df), "file_path").select(
        "file_name", "header", "csv_text", "record_id"
    )


def _assign_line_chunks(lines: DataFrame) -> DataFrame:
    """Assign each line its file's field count (``width``) and an independently parsable chunk (``piece``).

    Only lines with an odd number of quotes start or end a multiline record. One stray quote would break a check based
    on parity alone, so each split's chunk boundary is placed where no record can be open: after an odd-quote line that
    cannot start a record, or before one that cannot end one. Lines before the boundary belong to the previous chunk.
    """
    line, position = F.col("value"), F.col("position")
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    starts_multiline = has_odd_quotes & line.rlike(MULTILINE_START_PATTERN)
    split_stats = lines.groupBy("file_path", "split").agg(
        F.max(F.when(has_odd_quotes, position)).alias("last_odd"),
        F.max(F.when(starts_multiline, position)).alias("last_opening"),
        F.min(
            F.when(has_odd_quotes & ~line.rlike(MULTILINE_END_PATTERN), position).when(
                has_odd_quotes & ~starts_multiline, position + 1
            )
        ).alias("first_break"),
        F.min_by(
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))), position
        ).alias("commas"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_open_record = F.last(
        F.col("last_odd") == F.coalesce("last_opening", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    boundaries = split_stats.withColumn(
        "cut", F.when(has_open_record, F.col("first_break")).otherwise(0)
    ).select(
        "file_path",
        "split",
        "cut",
        F.max(F.when(F.col("cut").isNotNull(), F.col("split")))
        .over(preceding_window)
        .alias("previous"),
        (F.first("commas").over(file_window) + 1).alias("header_width"),
    )
    return lines.join(
        F.broadcast(scratch.stored(boundaries)), ["file_path", "split"]
    ).select(
        "file_path",
        F.when(position >= F.col("cut"), F.col("split"))
        .otherwise(F.col("previous"))
        .alias("piece"),
        "file_name",
        F.coalesce("width", "header_width").alias("width"),
        "value",
        "split",
        "position",
    )


def read_json_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read reviews and their ``run_id`` from the final JSON exports in ``folder``. Each file holds one JSON array."""
    reviews = spark.read.json(
        files.require_path(spark, folder, "export folder"),
        schema=schemas.to_ddl(schemas.REVIEW_FIELDS),
        pathGlobFilter="final_bank_reviews_*.json",
        multiLine=True,
        mode="FAILFAST",
    )
    return reviews.select(
        F.regexp_substr("_metadata.file_name", F.lit(RUN_ID_PATTERN)).alias("run_id"),
        *schemas.REVIEW_FIELDS,
    )
