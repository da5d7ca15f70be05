"""Streaming jobs that update metrics and alerts as reviews arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.numbers import is_star_rating
from branchvoice.operators import cleaning, sentiment, staging
from branchvoice.operators.star_schema import compute_branch_review_stats
from branchvoice.schemas import BRANCH_KEY
from branchvoice.sources.increments import UpsertTable
from branchvoice.streaming.job import StreamJob, start

SENTIMENT_LABELS = (sentiment.POSITIVE, sentiment.NEUTRAL, sentiment.NEGATIVE)
DAILY_SENTIMENT_SCHEMA = {
    "bank_name": "string",
    "scraped_on": "date",
    **dict.fromkeys(("reviews", *SENTIMENT_LABELS), "bigint"),
}

ALERT_MIN_REVIEWS = 10
ALERT_MIN_PERCENT = 80


def branch_stats(
    reviews: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each branch's valid review count, average rating, and first and last review dates."""
    stats = compute_branch_review_stats(
        cleaning.clean_reviews(reviews.dropna(subset=BRANCH_KEY))
    )
    schema = {**dict(stats.dtypes), "avg_rating": "double"}
    table = UpsertTable(
        reviews.sparkSession, f"{folder}/branches", schema, key=tuple(BRANCH_KEY)
    )
    return StreamJob(start(stats, folder, table.write, "update", every), table.read)


def daily_sentiment(
    reviews: DataFrame, lexicon: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain review counts for each sentiment label, per bank and scrape date.

    Each micro-batch is scored as a static DataFrame, so the lexicon can be any size. The batch's counts are then added
    to the stored totals.
    """
    group_keys = ["bank_name", "scraped_on"]
    table = UpsertTable(
        reviews.sparkSession,
        f"{folder}/days",
        DAILY_SENTIMENT_SCHEMA,
        key=tuple(group_keys),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = sentiment.analyze(batch_df, lexicon).withColumn(
            "scraped_on", F.col("scraped_at").cast("date")
        )
        batch_counts = scored_df.groupBy(*group_keys).agg(
            F.count("*").alias("reviews"),
            *[sentiment.count_label(label).alias(label) for label in SENTIMENT_LABELS],
        )
        combined_df = batch_counts.withColumn("changed", F.lit(True)).unionByName(
            table.read(), allowMissingColumns=True
        )
        sums = [F.sum(name).alias(name) for name in ("reviews", *SENTIMENT_LABELS)]
        table.write(
            combined_df.groupBy(*group_keys)
            .agg(*sums, F.bool_or("changed").alias("changed"))
            .filter("changed"),
            batch_id,
        )

    valid_df = staging.filter_valid_reviews(
        cleaning.clean_reviews(reviews.dropna(subset="scraped_at"))
    )
    scoring_input_df = valid_df.select(
        "review_id", "bank_name", "rating", "review_text", "scraped_at"
    )
    return StreamJob(
        start(scoring_input_df, folder, upsert_batch, "append", every), table.read
    )


def low_rating_alerts(
    reviews: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain an alert for each branch and 14-day window with at least 10 ratings, of which 80% or more are low.

    Windows slide weekly and start on Sundays. A window's row is written once it has enough reviews, and ``active`` is
    reset if later ratings bring it below the threshold. The job's ``read`` returns only active alerts.
    """
    rated_df = reviews.filter(is_star_rating(F.col("rating"))).dropna(
        subset=["branch_url", "scraped_at"]
    )
    next_sunday = F.next_day(F.col("scraped_at").cast("date"), "Sunday")
    windowed_df = rated_df.withColumn(
        "window_start", F.explode(F.array(next_sunday - 14, next_sunday - 7))
    )
    counts = windowed_df.groupBy("branch_url", "window_start").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("rating") <= sentiment.MAX_NEGATIVE_RATING).alias(
            "low_reviews"
        ),
    )
    is_active = F.col("low_reviews") * 100 >= F.col("reviews") * ALERT_MIN_PERCENT
    alerts_df = counts.filter(F.col("reviews") >= ALERT_MIN_REVIEWS).withColumn(
        "active", is_active
    )
    table = UpsertTable(
        reviews.sparkSession,
        f"{folder}/alerts",
        dict(alerts_df.dtypes),
        ("branch_url", "window_start"),
    )
    query = start(alerts_df, folder, table.write, "update", every)
    return StreamJob(query, lambda: table.read().filter("active").drop("active"))
