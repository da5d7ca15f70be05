"""Bank comparisons and bias-adjusted ratings based on reviewers who rate multiple branches or banks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.numbers import decimal_mean, is_star_rating
from branchvoice.operators.dedup import has_named_reviewer
from branchvoice.operators.partitioning import Salting, estimate_num_partitions
from branchvoice.sources import scratch

NUM_ITERATIONS = 10
SHRINKAGE = 5
CHECKPOINT_INTERVAL = 3


def _filter_named_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.filter(is_star_rating(F.col("rating")) & has_named_reviewer())


def compare_banks(reviews: DataFrame) -> DataFrame:
    """Return the reviewer count, preference counts and mean ratings for each pair of banks with shared reviewers.

    Reviews are aggregated to one mean rating per reviewer and bank before the self-join, so even the most frequent
    reviewer name contributes at most one row per bank pair. Those rows are partially aggregated before the shuffle.
    """
    rated = _filter_named_ratings(reviews).filter(F.col("bank_name").isNotNull())
    mean_ratings = rated.groupBy("reviewer_name", "bank_name").agg(
        decimal_mean(F.col("rating")).alias("opinion")
    )
    ratings_a = mean_ratings.toDF("reviewer_name", "bank_a", "a")
    ratings_b = mean_ratings.toDF("reviewer_name", "bank_b", "b")
    bank_pairs = ratings_a.join(ratings_b, "reviewer_name").filter(
        F.col("bank_a") < F.col("bank_b")
    )
    return bank_pairs.groupBy("bank_a", "bank_b").agg(
        F.count("*").alias("reviewers"),
        F.count_if(F.col("a") > F.col("b")).alias("prefer_a"),
        F.count_if(F.col("b") > F.col("a")).alias("prefer_b"),
        F.avg(F.col("a").cast("double")).alias("avg_rating_a"),
        F.avg(F.col("b").cast("double")).alias("avg_rating_b"),
    )


def compute_adjusted_ratings(
    reviews: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Return each branch's rating, adjusted for reviewer bias and small sample sizes.

    A rating is modelled as the global mean plus a branch effect plus a reviewer bias, and the two terms are fitted
    alternately (Koren, "Factor in the Neighbors", TKDD 2010). Only a reviewer's latest rating of a branch is used.
    """
    grouped = (
        _filter_named_ratings(reviews)
        .filter(F.col("branch_url").isNotNull())
        .groupBy("branch_url", "reviewer_name")
    )
    # URLs are long, so the iterations shuffle an MD5 hash instead.
    url_hash = F.unhex(F.md5("branch_url")).alias("branch")
    ratings = scratch.stored(
        grouped.agg(url_hash, F.max_by("rating", "review_id").alias("rating"))
    )
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    offset = F.sum(F.col("rating") - global_mean - F.col("offset")) / (
        F.count("*") + shrinkage
    )

    with (
        _cached_salted_join(
            ratings.drop("branch_url"), "branch", "reviewer_name"
        ) as join_effects,
        _cached_salted_join(ratings, "reviewer_name", "branch") as join_biases,
    ):
        ratings_with_bias = ratings.withColumn("offset", F.lit(0.0))
        for iteration in range(1, num_iterations):
            effects = ratings_with_bias.groupBy("branch").agg(offset.alias("offset"))
            biases = (
                join_effects(effects)
                .groupBy("reviewer_name")
                .agg(offset.alias("offset"))
            )
            ratings_with_bias = join_biases(
                biases
                if iteration % CHECKPOINT_INTERVAL
                else scratch.checkpoint(biases)
            )
        branch_ratings = ratings_with_bias.groupBy("branch_url").agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            (offset + global_mean).alias("adjusted_rating"),
        )
        return scratch.checkpoint(branch_ratings)


@contextmanager
def _cached_salted_join(
    ratings: DataFrame, key: str, other: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins offsets to ``ratings`` on ``key``.

    The ratings are salted, repartitioned and cached once, then reused across iterations.
    """
    salting = Salting.measure(ratings, [key])
    salted = salting.split(ratings, [other]).repartition(
        estimate_num_partitions(ratings), *salting.join_key
    )
    with scratch.cached(salted):
        yield lambda offsets: salted.join(
            salting.replicate(offsets).hint("shuffle_hash"), salting.join_key
        )
