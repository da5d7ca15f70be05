"""Queries that run a streaming job over the files of an input table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.operators.dedup import VISIT_KEY
from branchvoice.queries.cleaning import (
    DATED_REVIEWS_SQL,
    HAS_LETTERS_SQL,
    LAST_LOOKUPS_SQL,
)
from branchvoice.queries.sentiment import ANALYZED_REVIEWS_SQL
from branchvoice.queries.staging import LOAD_STAGING_REVIEWS_SQL
from branchvoice.sources import scratch
from branchvoice.sources.inputs import InputTables
from branchvoice.streaming import catalog
from branchvoice.streaming.job import StreamJob


def _run_stream_to_completion(
    start: Callable[[InputTables, str], StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return start(
        InputTables(spark, data_dir), scratch.new_scratch_path(spark, "stream")
    ).finish()


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews from the stream of saved pages, appending each exactly once.

    The output matches the batch job regardless of how the pages are split into micro-batches.
    """
    return _run_stream_to_completion(catalog.ingest_reviews, spark, data_dir)


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each incoming review, with cleaned values for accepted reviews.

    ``outcome`` is ``accepted``, ``invalid_text`` or ``constraint``.
    """
    validated_df = _run_stream_to_completion(catalog.clean_reviews, spark, data_dir)
    value_columns = (
        "branch_address",
        "reviewer_name",
        "rating",
        "review_date_normalized",
    )
    is_accepted = F.col("outcome") == "accepted"
    return validated_df.select(
        "review_id",
        "outcome",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in value_columns],
    )


STREAM_CLEAN_REVIEWS_SQL = f"""
SELECT review_id,
       CASE WHEN id IS NOT NULL THEN 'accepted' WHEN usable THEN 'constraint' ELSE 'invalid_text' END AS outcome,
       branch_address, reviewer_name, rating, review_date_normalized
FROM (SELECT review_id, {HAS_LETTERS_SQL} AS usable FROM raw_reviews)
LEFT JOIN ({LOAD_STAGING_REVIEWS_SQL}) USING (review_id)
"""


def stream_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty reviews from the stream and deduplicate the rest within and across micro-batches.

    ``review_id`` comes from the first occurrence to arrive.
    """
    deduplicated_df = _run_stream_to_completion(catalog.dedup_reviews, spark, data_dir)
    return deduplicated_df.select(
        *VISIT_KEY, "reviewer_name", "rating", "review_date", "text_start", "review_id"
    )


def stream_latest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest address and phone number of each place from the stream of lookups.

    A failed lookup overwrites the address, so ``last_good_address`` retains the latest non-empty one.
    """
    return _run_stream_to_completion(catalog.latest_places, spark, data_dir)


STREAM_LATEST_PLACES_SQL = f"""
SELECT url, lookup_id, address, phone, error,
       (SELECT arg_max(d.address, d.lookup_id) FROM place_details d WHERE d.url = p.url AND d.address <> '')
           AS last_good_address
FROM ({LAST_LOOKUPS_SQL}) p WHERE url IS NOT NULL
"""


def stream_match_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming listings to the lookups made for them in the seven days after their run started.

    This is a stream-stream inner join: either side may arrive first, and unmatched rows are not returned.
    """
    return _run_stream_to_completion(catalog.match_lookups, spark, data_dir)


STREAM_MATCH_LOOKUPS_SQL = r"""
SELECT DISTINCT listing_id, lookup_id, branch_url, try_strptime(run_id, '%Y%m%d_%H%M%S') AS run_start,
       scraped_at AS looked_up_at, p.address, phone
FROM raw_branches JOIN place_details p ON url = branch_url
WHERE regexp_full_match(run_id, '\d{8}_\d{6}') AND scraped_at >= run_start AND scraped_at < run_start + INTERVAL 7 DAY
"""


def stream_branch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each branch's review count, average rating, and first and last review dates."""
    return _run_stream_to_completion(catalog.branch_stats, spark, data_dir)


STREAM_BRANCH_STATS_SQL = f"""
SELECT bank_name, branch_name, branch_url, count(*) AS review_count, avg(rating) AS avg_rating,
       min(review_date_normalized) AS first_review_date, max(review_date_normalized) AS last_review_date
FROM ({DATED_REVIEWS_SQL}) WHERE {HAS_LETTERS_SQL} AND bank_name || branch_name || branch_url IS NOT NULL GROUP BY ALL
"""


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sentiment counts by bank and scrape date."""
    return _run_stream_to_completion(catalog.daily_sentiment, spark, data_dir)


STREAM_DAILY_SENTIMENT_SQL = f"""
SELECT bank_name, scraped_at::DATE AS scraped_on, count(*) AS reviews,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (sentiment_label = 'negative') AS negative
FROM ({ANALYZED_REVIEWS_SQL}) WHERE scraped_at IS NOT NULL GROUP BY ALL
"""


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches and 14-day sliding windows in which most scraped reviews have one or two stars.

    An alert requires at least ten ratings, 80% or more of them low. A window starts every Sunday, so windows overlap.
    """
    return _run_stream_to_completion(catalog.low_rating_alerts, spark, data_dir)


STREAM_LOW_RATING_ALERTS_SQL = """
SELECT branch_url, window_start, count(*) AS reviews, count(*) FILTER (rating <= 2) AS low_reviews
FROM (SELECT *, scraped_at::DATE - dayofweek(scraped_at)::INTEGER - unnest([0, 7]) AS window_start FROM raw_reviews)
WHERE branch_url IS NOT NULL AND scraped_at IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY ALL HAVING reviews >= 10 AND low_reviews * 5 >= reviews * 4
"""
