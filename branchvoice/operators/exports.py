"""Parse raw CSV export records (``record_id``, ``file_name``, ``csv_text``) into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions import csv_fields
from branchvoice.functions.export_names import (
    DATASETS,
    infer_dataset,
    build_final_file_name,
    parse_file_name,
)
from branchvoice.functions.values import case_when

HEADER_PATTERN = r'\A(?:bank_name|"bank_name"),'


def filter_final_file(records: DataFrame, dataset: str, run_id: str) -> DataFrame:
    return records.filter(F.col("file_name") == build_final_file_name(dataset, run_id))


def parse_records(records: DataFrame, dataset: str) -> DataFrame:
    """Parse the well-formed records of ``dataset``, skipping headers. Missing and unparseable values become null."""
    fields = DATASETS[dataset]
    csv_text = F.col("csv_text")
    is_data_row = csv_fields.is_record(csv_text, len(fields)) & ~csv_text.rlike(
        HEADER_PATTERN
    )
    # Exploding zero or one element stops downstream filters from each re-evaluating the split.
    raw_fields = F.explode(
        F.when(is_data_row, F.array(csv_fields.split_record(csv_text)))
    ).alias("fields")
    split_records = _filter_by_dataset(records, dataset).select(
        "record_id", "file_name", raw_fields
    )
    unquoted = split_records.withColumns(
        {name: csv_fields.unquote(F.col("fields")[i]) for i, name in enumerate(fields)}
    )
    typed_columns = {
        name: csv_fields.lenient_cast(F.col(name), data_type)
        for name, data_type in fields.items()
    }
    return unquoted.withColumns(typed_columns).drop("fields")


def parse_branches(records: DataFrame) -> DataFrame:
    """Parse branch records, defaulting a null address to an empty string and a null review count to 0."""
    return parse_records(records, "branches").fillna({"address": "", "review_count": 0})


def find_malformed_records(records: DataFrame, dataset: str) -> DataFrame:
    """Return the records of ``dataset`` that :func:`parse_records` cannot parse."""
    return _filter_by_dataset(records, dataset).filter(
        ~csv_fields.is_record(F.col("csv_text"), len(DATASETS[dataset]))
    )


def find_complete_runs(files: DataFrame) -> DataFrame:
    """Return the ``run_id`` of every run that has a final file for both datasets."""
    parsed_names = (
        files.select("file_name")
        .distinct()
        .withColumns(parse_file_name(F.col("file_name")))
    )
    final_files = parsed_names.filter(F.col("status") == "final")
    return (
        final_files.groupBy("run_id")
        .count()
        .filter(F.col("count") == len(DATASETS))
        .select("run_id")
    )


def build_file_inventory(records: DataFrame) -> DataFrame:
    """Return one row per file with its dataset, status, and total and malformed record counts.

    ``selected`` flags the final files of the latest complete run.
    """
    is_malformed = case_when(
        (
            F.col("dataset") == dataset,
            ~csv_fields.is_record(F.col("csv_text"), len(fields)),
        )
        for dataset, fields in DATASETS.items()
    )
    with_dataset = records.withColumn("dataset", infer_dataset(F.col("file_name")))
    file_stats = with_dataset.groupBy("file_name", "dataset").agg(
        F.count("*").alias("records"),
        F.sum(is_malformed.cast("int")).alias("malformed"),
    )
    latest_run_id = find_complete_runs(records).agg(F.max("run_id")).scalar()
    is_selected = F.coalesce(
        (F.col("status") == "final") & (F.col("run_id") == latest_run_id), F.lit(False)
    )
    return file_stats.withColumns(parse_file_name(F.col("file_name"))).select(
        "file_name",
        "dataset",
        "status",
        "run_id",
        "records",
        "malformed",
        is_selected.alias("selected"),
    )


def _filter_by_dataset(records: DataFrame, dataset: str) -> DataFrame:
    return records.filter(infer_dataset(F.col("file_name")) == dataset)
