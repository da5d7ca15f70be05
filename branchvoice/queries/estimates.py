"""Approximate queries that trade a small, bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import sketches
from branchvoice.queries.views import DerivedViews
from branchvoice.sources import scratch


def approx_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per bank and run, per bank and overall by merging persisted sketches.

    A null ``run_id`` or ``bank_name`` marks a rollup over that column. The standard error is below 1%, and
    ``reviews`` is exact.
    """
    reviewer_sketches = scratch.stored(
        sketches.build_reviewer_sketches(
            DerivedViews(spark, data_dir).read("raw_reviews")
        )
    )
    return sketches.unique_reviewers(reviewer_sketches)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of review length per bank and star rating.

    Each quantile is an observed length, with a relative rank error of at most 1/2000.
    """
    return sketches.estimate_length_quantiles(
        DerivedViews(spark, data_dir).read("raw_reviews")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams that make up at least 0.1% of all occurrences, without counting rare terms.

    ``total_terms`` is exact. ``occurrences`` may be overestimated by up to 0.03% of ``total_terms``.
    """
    return sketches.find_frequent_terms(DerivedViews(spark, data_dir).corpus())
