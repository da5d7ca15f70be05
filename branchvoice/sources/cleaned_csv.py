"""Read cleaned branches and reviews from CSV files without IDs, such as hand-corrected or third-party files."""

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions import csv_fields
from branchvoice.functions.values import create_local_df
from branchvoice.sources import files, scratch
from branchvoice.sources.cleaned import DATASETS
from branchvoice.sources.export_folder import read_csv_records
from branchvoice.sources.increments import BatchFolder

ROW_ID_COLUMNS = {"branches": "listing_id", "reviews": "review_id"}
OPTIONAL_COLUMNS = {
    *ROW_ID_COLUMNS.values(),
    "run_id",
    "original_address",
    "phone",
    "helpful_count",
    "response_from_owner",
}


@dataclass(frozen=True)
class CleanedCsv:
    """A dataset's well-formed ``rows``, with IDs assigned in file and line order, and its ``malformed`` records."""

    rows: DataFrame
    malformed: DataFrame


def read_cleaned_csv(spark: SparkSession, directory: str, dataset: str) -> CleanedCsv:
    """Read the CSV files for ``dataset`` in ``directory``, resolving columns by header name rather than position."""
    records_df = scratch.stored(
        read_csv_records(spark, _list_dataset_paths(spark, directory, dataset))
    )
    data_df = records_df.filter(F.col("csv_text") != F.col("header"))
    schema = DATASETS[dataset]
    parsed_dfs = [create_local_df(spark, [], schema)]
    is_well_formed = F.lit(False)
    for (header,) in records_df.select("header").distinct().collect():
        column_names = next(csv.reader([header]))
        if missing_columns := schema.keys() - OPTIONAL_COLUMNS - set(column_names):
            raise files.MissingInputError(
                f"Cleaned {dataset} in {directory} lack the columns {', '.join(sorted(missing_columns))}"
            )
        matches_header = (F.col("header") == header) & csv_fields.is_record(
            F.col("csv_text"), len(column_names)
        )
        parsed_dfs.append(
            _parse_records(data_df.filter(matches_header), column_names, dataset)
        )
        is_well_formed |= matches_header
    malformed_df = data_df.filter(~is_well_formed).select(
        *schemas.EXPORT_RECORDS, F.lit("malformed_record").alias("reason")
    )
    return CleanedCsv(scratch.stored(reduce(DataFrame.union, parsed_dfs)), malformed_df)


def _list_dataset_paths(spark: SparkSession, directory: str, dataset: str) -> list[str]:
    """List the CSV files and committed part-file directories whose name has ``dataset`` as its first ``DATASETS`` match."""
    paths = []
    for name, is_dir in files.list_entries(spark, directory).items():
        matching_datasets = [
            candidate for candidate in DATASETS if candidate in name.lower()
        ]
        if matching_datasets[:1] != [dataset] or not name.lower().endswith(
            (".csv", "_csv")
        ):
            continue
        path = f"{directory}/{name}"
        description = f"finished write of the cleaned {dataset}"
        is_directly_readable = not is_dir or files.exists(spark, f"{path}/_SUCCESS")
        paths.append(
            path
            if is_directly_readable
            else BatchFolder(spark, path).latest(description)
        )
    if not paths:
        raise files.MissingInputError(
            f"No CSV of cleaned {dataset} found in {directory}"
        )
    return paths


def _parse_records(
    records_df: DataFrame, column_names: list[str], dataset: str
) -> DataFrame:
    schema = DATASETS[dataset]
    fields_df = records_df.select(
        "record_id",
        F.explode(F.array(csv_fields.split_record(F.col("csv_text")))).alias("fields"),
    )
    string_columns = {
        name: csv_fields.unquote(F.col("fields")[column_names.index(name)])
        for name in schema
        if name in column_names
    }
    typed_columns = {
        name: csv_fields.lenient_cast(F.col(name), schema[name])
        for name in string_columns
        if name != ROW_ID_COLUMNS[dataset]
    }
    output_columns = (
        dict.fromkeys(schema, F.lit(None))
        | typed_columns
        | {ROW_ID_COLUMNS[dataset]: F.col("record_id")}
    )
    return schemas.conform(
        fields_df.withColumns(string_columns).withColumns(output_columns), schema
    )
