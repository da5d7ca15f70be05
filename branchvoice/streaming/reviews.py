"""Streaming jobs that ingest, clean and deduplicate reviews into append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.text import has_letters, extract_text_prefix
from branchvoice.functions.values import hash_key
from branchvoice.operators import cleaning, dedup, staging
from branchvoice.operators import pages as extraction
from branchvoice.session import run_concurrently
from branchvoice.sources import scratch
from branchvoice.sources.increments import AppendTable
from branchvoice.streaming.job import StreamJob, deduplicate_stream, start

REJECTED_REVIEWS_SCHEMA = {
    **schemas.RAW_REVIEWS,
    "outcome": "string",
    "reason": "string",
}
DISTINCT_REVIEWS_SCHEMA = {**schemas.RAW_REVIEWS, "text_start": "string"}


def ingest_reviews(
    pages: DataFrame,
    branches: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append the reviews from each newly saved page that belongs to one of the known ``branches``.

    Pages are parsed before deduplication, so no HTML is shuffled. The state store holds only page ids.
    """
    table = AppendTable(
        pages.sparkSession, f"{output_dir}/reviews", extraction.PAGE_REVIEWS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.cached(batch_df):
            table.write(extraction.collect_parsed_reviews(batch_df, branches), batch_id)

    new_pages = deduplicate_stream(extraction.parse_review_pages(pages), "page_id")
    return StreamJob(
        start(new_pages, output_dir, write_batch, "append", trigger_interval),
        table.read,
    )


def clean_reviews(
    reviews: DataFrame,
    addresses: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append cleaned, valid reviews to ``accepted`` and all others, with a rejection reason, to ``rejected``.

    Reading the job's output returns the union of both tables, distinguished by the ``outcome`` column.
    """
    spark = reviews.sparkSession
    accepted_table = AppendTable(
        spark, f"{output_dir}/accepted", schemas.CLEANED_REVIEWS
    )
    rejected_table = AppendTable(
        spark, f"{output_dir}/rejected", REJECTED_REVIEWS_SCHEMA
    )
    has_valid_text = has_letters(F.col("review_text"))
    constraints = staging.REVIEW_CONSTRAINTS
    rejection_columns = {
        "outcome": F.when(has_valid_text, "constraint").otherwise("invalid_text"),
        "reason": F.when(has_valid_text, constraints.reason()).otherwise(
            "too_few_letters"
        ),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: accepted_table.write(
                staging.filter_valid_reviews(
                    cleaning.clean_reviews(batch_df, addresses)
                ),
                batch_id,
            ),
            lambda: rejected_table.write(
                batch_df.filter(~(has_valid_text & constraints.are_met())).withColumns(
                    rejection_columns
                ),
                batch_id,
            ),
        )

    def read_output() -> DataFrame:
        accepted_df = accepted_table.read().withColumn("outcome", F.lit("accepted"))
        return accepted_df.unionByName(rejected_table.read(), allowMissingColumns=True)

    return StreamJob(
        start(reviews, output_dir, write_batch, "append", trigger_interval), read_output
    )


def dedup_reviews(
    reviews: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamJob:
    """Deduplicate the meaningful reviews within each visit, appending the first copy to arrive.

    The state store holds a hash of each review's deduplication key instead of its text.
    """
    table = AppendTable(
        reviews.sparkSession, f"{output_dir}/reviews", DISTINCT_REVIEWS_SCHEMA
    )
    # Adding zero normalises -0.0 to 0.0, which would otherwise hash differently.
    meaningful_df = reviews.filter(dedup.is_meaningful()).withColumn(
        "rating", nan_to_null(F.col("rating")) + 0.0
    )
    dedup_columns = {
        "text_start": extract_text_prefix(F.col("review_text")),
        "digest": hash_key(*dedup.VISIT_KEY, *dedup.review_dedup_key()),
    }
    deduplicated_df = deduplicate_stream(
        meaningful_df.withColumns(dedup_columns), "digest"
    )
    return StreamJob(
        start(deduplicated_df, output_dir, table.write, "append", trigger_interval),
        table.read,
    )
