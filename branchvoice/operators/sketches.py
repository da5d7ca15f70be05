"""Approximate aggregations using fixed-size sketches, which avoid shuffling every reviewer or term."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.operators.cleaning import filter_usable_text
from branchvoice.operators.dedup import ANONYMOUS
from branchvoice.operators.terms import all_terms

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch that tracks n items overcounts by less than 2.7 / n of the total.
TRACKED_PER_REPORTED_TERM = 10
MERGE_GROUPS = 64


def build_reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Return the review count and a HyperLogLog ``sketch`` of the reviewers for each bank and run."""
    # Hash the name first, because the sketch would otherwise ignore empty strings.
    reviewer_hash = F.xxhash64(F.coalesce("reviewer_name", F.lit(ANONYMOUS)))
    grouped = reviews.filter(F.col("bank_name").isNotNull()).groupBy(
        "bank_name", "run_id"
    )
    return grouped.agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg(reviewer_hash, REGISTER_BITS).alias("sketch"),
    )


def unique_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per bank and run, per bank and overall by merging the sketches."""
    return sketches.rollup("bank_name", "run_id").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_reviewers"),
    )


def estimate_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of text length for each bank and star rating."""
    rated = filter_usable_text(reviews).filter(
        F.col("bank_name").isNotNull() & F.col("rating").isin(1, 2, 3, 4, 5)
    )
    lengths = rated.select(
        "bank_name",
        F.col("rating").cast("int").alias("stars"),
        F.length("review_text").alias("n"),
    )
    stats = lengths.groupBy("bank_name", "stars").agg(
        F.count("*").alias("reviews"),
        F.max("n").alias("max_length"),
        F.percentile_approx("n", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def find_frequent_terms(corpus: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every term with at least ``min_share`` of all occurrences, in a single pass that shuffles only sketches.

    Counts are never underestimated, and are overestimated by less than a third of ``min_share``, so a few rarer
    terms may be included. Sketches are merged in a two-level aggregation so that no single task receives them all.
    """
    max_reported = math.ceil(1 / min_share)
    max_tracked = max_reported * TRACKED_PER_REPORTED_TERM
    occurrences = corpus.select(F.explode(all_terms()).alias("term"))
    grouped = occurrences.withColumn(
        "group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("group")
    partial_sketches = grouped.agg(
        F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Spark fails when combining zero sketches. Grouping by a constant makes empty input return no rows instead.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("total_terms"),
    )
    estimates = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * max_reported})")
    ).alias("term", "occurrences")
    is_frequent = F.col("occurrences") >= F.floor(F.col("total_terms") * min_share)
    return merged_sketch.select(estimates, "total_terms").filter(is_frequent)
