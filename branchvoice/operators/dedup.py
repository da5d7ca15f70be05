"""Deduplication keys and rules for scraped branches and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.text import extract_text_prefix
from branchvoice.operators.rows import first_per_key

# Identifies one visit to a branch's page. A URL listed under two banks is visited once per bank.
VISIT_KEY = ["run_id", "bank_name", "branch_url"]

ANONYMOUS = "Anonymous"
MAX_TRIVIAL_TEXT_LENGTH = 5


def is_meaningful_text(text: Column) -> Column:
    return F.length(text) > MAX_TRIVIAL_TEXT_LENGTH


def is_meaningful() -> Column:
    """Return whether a review has a rating above zero or non-trivial text."""
    return (nan_to_null(F.col("rating")) > 0) | is_meaningful_text(F.col("review_text"))


def has_named_reviewer() -> Column:
    """Return whether the reviewer name can be used to match the author across reviews."""
    return ~F.col("reviewer_name").isin("", ANONYMOUS)


def review_dedup_key() -> list[Column]:
    """Return the columns that identify duplicate reviews within a visit."""
    text_prefix = extract_text_prefix(F.col("review_text")).alias("text_start")
    return [F.col("reviewer_name"), F.col("rating"), F.col("review_date"), text_prefix]


def first_listings(branches: DataFrame) -> DataFrame:
    """Keep the first listing per run, bank and URL, with the occurrence count in ``copies``."""
    return first_per_key(
        branches.withColumn("rating", nan_to_null(F.col("rating"))),
        VISIT_KEY,
        ["listing_id"],
    )


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first occurrence of each meaningful review per visit, with the occurrence count in ``copies``."""
    meaningful_reviews = reviews.filter(is_meaningful()).withColumn(
        "rating", nan_to_null(F.col("rating"))
    )
    return first_per_key(
        meaningful_reviews, [*VISIT_KEY, *review_dedup_key()], ["review_id"]
    )
