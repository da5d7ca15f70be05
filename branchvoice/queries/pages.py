"""Queries over saved web pages."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.functions.values import create_local_df
from branchvoice.operators import collection, pages
from branchvoice.plans import ingest
from branchvoice.sources import scratch
from branchvoice.sources.inputs import InputTables


def extract_branch_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, URL, address, rating and review count from each result card on the saved search pages.

    One row per page and ``card_no``. A missing name defaults to the bank name, and the review count is used only if
    the rating can be parsed.
    """
    return pages.branch_cards(InputTables(spark, data_dir).read("saved_pages"))


def extract_review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all candidate field values from each review container, to help inspect a new page layout.

    One row per page and ``container_no``. Containers can be nested, so one review may produce several rows.
    """
    return pages.review_candidates(InputTables(spark, data_dir).read("saved_pages"))


def resolve_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the reviewer, rating, text and relative date for each review container.

    No rows are filtered at this stage. A missing name defaults to ``Anonymous`` and a missing rating to 0.
    """
    return pages.review_fields(InputTables(spark, data_dir).read("saved_pages"))


def extract_place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full address and phone number from each saved place page.

    One row per page. ``failed`` distinguishes pages that could not be saved from pages that contain neither value.
    """
    return pages.place_details(InputTables(spark, data_dir).read("saved_pages"))


def ingest_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest branches from the search pages, deduplicated by run, bank and URL, and write CSV snapshots.

    Search results for neighbouring cities overlap, so only the first card for each branch is kept.
    """
    return ingest.ingest_branches(
        InputTables(spark, data_dir).read("saved_pages"),
        scratch.new_scratch_path(spark, "raw"),
    )


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews joined to their branches, and write CSV and JSON snapshots and a report for each run.

    Reviews are deduplicated per page, and dropped if they have no rating or text, or no matching branch in their run.
    """
    _, reviews = ingest.ingest_pages(
        InputTables(spark, data_dir).read("saved_pages"),
        scratch.new_scratch_path(spark, "raw"),
    )
    return reviews


def ingest_with_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run one bank at a time and return a log of snapshot writes with their cumulative row counts.

    A ``progress`` snapshot is written after each bank, so completed banks are available before the ``final`` one.
    """
    tables = InputTables(spark, data_dir)
    output_dir = scratch.new_scratch_path(spark, "raw")
    snapshot_writes = ingest.ingest_bank_by_bank(
        tables.read("saved_pages"), tables.read("banks"), output_dir
    )
    return create_local_df(spark, list(snapshot_writes), ingest.SAVES)


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages with empty or partial extraction results per run and page kind, to detect layout changes."""
    return pages.extraction_health(InputTables(spark, data_dir).read("saved_pages"))


def search_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a collection run's searches in order with their saved page counts, to identify missed searches.

    Each bank is searched in every city and then nationwide. ``city`` is null for the nationwide search.
    """
    tables = InputTables(spark, data_dir)
    targets = collection.search_targets(tables.read("banks"), tables.read("cities"))
    return collection.with_saved_pages(targets, tables.read("saved_pages"))


SEARCH_TARGETS_SQL = """
WITH targets AS (
    SELECT bank_no, bank_name, unnest((SELECT list(cities) FROM cities), recursive := true) FROM banks
    UNION ALL
    SELECT bank_no, bank_name, NULL, NULL FROM banks
)
SELECT row_number() OVER (ORDER BY t.bank_no, t.city_no NULLS LAST) AS target_no, t.bank_name, t.city,
       concat_ws(' ', t.bank_name, t.city, 'Morocco') AS search_text,
       count(DISTINCT p.page_id) AS pages_saved, max(p.scraped_at) AS last_scraped_at
FROM targets t
LEFT JOIN saved_pages p ON p.kind = 'search' AND p.bank_name = t.bank_name AND p.city IS NOT DISTINCT FROM t.city
GROUP BY t.bank_no, t.city_no, t.bank_name, t.city
"""
