"""Queries that read raw exports and write snapshots."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.functions.csv_fields import MISSING_VALUE_WORDS
from branchvoice.operators import exports
from branchvoice.operators.partitioning import repartition_small_input
from branchvoice.operators.rows import is_latest_run
from branchvoice.plans import clean
from branchvoice.queries.cleaning import (
    COLLECTED_REVIEWS_SQL,
    HAS_LETTERS_SQL,
    WITH_REVIEW_DATES_SQL,
)
from branchvoice.sources import scratch
from branchvoice.sources.cleaned import CleanedFolder
from branchvoice.sources.inputs import InputTables
from branchvoice.sources.snapshots import SnapshotStore

MISSING_VALUES_SQL = str(("", *MISSING_VALUE_WORDS))
CSV_FIELD_SQL = r'("(?:[^"]|"")*"|[^",\r\n]*)'
NUMBER_SQL = r"'^ *(([+-]?[0-9]+)(\.[0-9]+)?) *$'"
TIME_SQL = r"'^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'"

SPLIT_RECORDS_SQL = f"""
SELECT *,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN NULL
            WHEN contains(lower(file_name), 'branches') THEN 'branches'
            WHEN contains(lower(file_name), 'reviews') THEN 'reviews' END AS dataset,
       [CASE WHEN x ^@ '"' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(csv_text || ',', '{CSV_FIELD_SQL},', 1)] AS unquoted,
       [CASE WHEN x NOT IN {MISSING_VALUES_SQL} THEN x END FOR x IN unquoted] AS f,
       coalesce(regexp_full_match(csv_text || ',', '({CSV_FIELD_SQL},)+')
                AND len(f) = CASE dataset WHEN 'branches' THEN 6 ELSE 11 END, false) AS well_formed
FROM export_records
"""


def read_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all review exports into typed rows, setting invalid values to null and quarantining malformed records.

    Files are identified by name. Records must be strict CSV with 11 fields, and tokens like ``N/A`` are read as null.
    """
    records = InputTables(spark, data_dir).read("export_records")
    CleanedFolder.in_scratch(spark).quarantine(
        "reviews", exports.find_malformed_records(records, "reviews")
    )
    return exports.parse_records(
        repartition_small_input(records, "record_id"), "reviews"
    )


READ_REVIEW_EXPORTS_SQL = f"""
SELECT record_id, file_name, f[1] AS bank_name, f[2] AS branch_name, f[3] AS branch_address, f[4] AS branch_url,
       f[5] AS reviewer_name, try_cast(regexp_extract(f[6], {NUMBER_SQL}, 1) AS DOUBLE) AS rating,
       f[7] AS review_text, f[8] AS review_date,
       try_cast(regexp_extract(f[9], {NUMBER_SQL}, 2) AS INTEGER) AS helpful_count, f[10] AS response_from_owner,
       CASE WHEN f[11] >= '0001' THEN try_cast(regexp_extract(f[11], {TIME_SQL}) AS TIMESTAMP) END AS scraped_at
FROM ({SPLIT_RECORDS_SQL})
WHERE dataset = 'reviews' AND well_formed AND unquoted[1] <> 'bank_name'
"""


def read_branch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all branch exports, filling in missing addresses and review counts and quarantining malformed records."""
    records = InputTables(spark, data_dir).read("export_records")
    CleanedFolder.in_scratch(spark).quarantine(
        "branches", exports.find_malformed_records(records, "branches")
    )
    return exports.parse_branches(records)


READ_BRANCH_EXPORTS_SQL = f"""
SELECT record_id, file_name, f[1] AS bank_name, f[2] AS branch_name, f[3] AS branch_url, coalesce(f[4], '') AS address,
       try_cast(regexp_extract(f[5], {NUMBER_SQL}, 1) AS DOUBLE) AS rating,
       coalesce(try_cast(regexp_extract(f[6], {NUMBER_SQL}, 2) AS INTEGER), 0) AS review_count
FROM ({SPLIT_RECORDS_SQL})
WHERE dataset = 'branches' AND well_formed AND unquoted[1] <> 'bank_name'
"""


def export_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file with its dataset, total and malformed record counts, and whether it is selected for cleaning.

    One row per file. ``selected`` marks the final branch and review files of the latest run that has both.
    """
    return exports.build_file_inventory(
        InputTables(spark, data_dir).read("export_records")
    )


EXPORT_INVENTORY_SQL = rf"""
WITH files AS (
    SELECT file_name, dataset, count(*) AS records,
           CASE WHEN dataset IS NOT NULL THEN count(*) FILTER (NOT well_formed) END AS malformed,
           regexp_extract(file_name, '^(final|progress)_bank_(?:branches|reviews)_(\d{{8}}_\d{{6}})\.csv$',
                          ['status', 'run_id']) AS name
    FROM ({SPLIT_RECORDS_SQL}) GROUP BY file_name, dataset
), latest AS (
    SELECT name FROM files WHERE name.status = 'final' GROUP BY name HAVING count(*) = 2 ORDER BY name DESC LIMIT 1
)
SELECT file_name, dataset, nullif(name.status, '') AS status, nullif(name.run_id, '') AS run_id, records, malformed,
       name IN (SELECT name FROM latest) AS selected
FROM files
"""


def clean_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reviews in the latest complete export, skipping address enrichment for speed.

    Raises :class:`branchvoice.sources.files.MissingInputError` before writing any output if no run is complete.
    """
    folder = CleanedFolder.in_scratch(spark)
    clean.clean_export(InputTables(spark, data_dir).read("export_records"), folder)
    return folder.read("reviews").withColumnRenamed("review_id", "record_id")


CLEAN_LATEST_EXPORT_SQL = f"""
WITH undated AS (
    SELECT record_id, run_id, r.* EXCLUDE (record_id, file_name)
    FROM ({READ_REVIEW_EXPORTS_SQL}) r JOIN ({EXPORT_INVENTORY_SQL}) i ON i.file_name = r.file_name AND i.selected
    WHERE {HAS_LETTERS_SQL}
)
{WITH_REVIEW_DATES_SQL}
"""


def snapshot_runs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews to per-run CSV snapshots, write the latest run a second time, and read them back.

    The round trip is lossless except that empty strings and tokens like ``None`` are read back as null.
    """
    reviews = InputTables(spark, data_dir).read("raw_reviews")
    snapshots = SnapshotStore(
        spark, scratch.new_scratch_path(spark, "raw"), "reviews", "csv"
    )
    snapshots.save(reviews)
    snapshots.save(reviews.filter(is_latest_run(reviews)))
    return snapshots.read(schemas.RAW_REVIEWS).select(
        "review_id", "run_id", "status", *schemas.REVIEW_FIELDS
    )


SNAPSHOT_RUNS_CSV_SQL = f"""
SELECT review_id, run_id, 'final' AS status, {", ".join(schemas.REVIEW_FIELDS)}
FROM (
    SELECT review_id, run_id, rating, helpful_count, scraped_at,
           list_filter([COLUMNS('name|address|url|text|date|owner')], lambda x: x NOT IN {MISSING_VALUES_SQL})[1]
    FROM ({COLLECTED_REVIEWS_SQL})
)
"""


def snapshot_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews to per-run JSON snapshots and read them back. The round trip is lossless."""
    snapshots = SnapshotStore(
        spark, scratch.new_scratch_path(spark, "raw"), "reviews", "json"
    )
    snapshots.save(InputTables(spark, data_dir).read("raw_reviews"))
    return snapshots.read(schemas.RAW_REVIEWS).drop("status")


SNAPSHOT_REVIEWS_JSON_SQL = COLLECTED_REVIEWS_SQL
