"""The star schema: four dimension tables and a fact table, built from staged branches and reviews."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions import dates, locations
from branchvoice.functions.numbers import safe_mean, round_cents
from branchvoice.functions.values import case_when
from branchvoice.operators.numbering import add_row_number
from branchvoice.operators.partitioning import join_lookup
from branchvoice.operators.sentiment import NEUTRAL, join_sentiment
from branchvoice.schemas import BRANCH_KEY

# Natural key of dim_branch, in the sort order used to assign surrogate keys.
LISTING_COLUMNS = [*BRANCH_KEY, "address", "listed_rating", "listed_review_count"]
# Staged review columns required by the star schema.
REVIEW_COLUMNS = [
    "review_id",
    *BRANCH_KEY,
    "reviewer_name",
    "rating",
    "review_text",
    "scraped_at",
    "review_date_normalized",
]

# Description and score of each sentiment label.
SENTIMENT_DEFINITIONS = {
    "positive": ("Positive customer feedback", 1),
    "neutral": ("Neutral or mixed feedback", 0),
    "negative": ("Negative customer feedback", -1),
}
UNKNOWN_SENTIMENT = "Unknown sentiment"


def dim_bank(branches: DataFrame, reviews: DataFrame, run_time: datetime) -> DataFrame:
    """Build the bank dimension: one row per bank with a branch. Both inputs are aggregated by bank before the join."""
    branch_stats = branches.groupBy("bank_name").agg(
        F.count_distinct("branch_name").alias("total_branches"),
        F.count_distinct("branch_url").alias("unique_locations"),
        round_cents(safe_mean(F.col("rating"))).alias("avg_branch_rating"),
    )
    review_stats = reviews.groupBy("bank_name").agg(
        F.count("*").alias("total_reviews"),
        round_cents(safe_mean(F.col("rating"))).alias("avg_review_rating"),
        F.count_distinct("reviewer_name").alias("unique_reviewers"),
    )
    banks = branch_stats.join(review_stats, "bank_name", "left").fillna(
        0, review_stats.columns[1:]
    )
    return (
        add_row_number(banks, ["bank_name"], "bank_id")
        .withColumns(_audit_columns(run_time))
        .select(*schemas.DIM_BANK)
    )


def deduplicate_listings(branches: DataFrame) -> DataFrame:
    """Deduplicate staged branches. A branch whose listing changed between runs keeps one row per version."""
    renamed = branches.withColumnsRenamed(
        {"rating": "listed_rating", "review_count": "listed_review_count"}
    )
    return renamed.select(*LISTING_COLUMNS).distinct()


def with_location_columns(df: DataFrame) -> DataFrame:
    address = F.col("address")
    return df.withColumns(
        {"city": locations.city(address), "postal_code": locations.postal_code(address)}
    )


def compute_branch_review_stats(reviews: DataFrame) -> DataFrame:
    """Return the review count, mean rating, and first and last review date per branch. Supports streaming input."""
    return reviews.groupBy(*BRANCH_KEY).agg(
        F.count("*").alias("review_count"),
        safe_mean(F.col("rating")).alias("avg_rating"),
        F.min("review_date_normalized").alias("first_review_date"),
        F.max("review_date_normalized").alias("last_review_date"),
    )


def dim_branch(
    branches: DataFrame, reviews: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the branch dimension: one row per distinct listing, with its location and review statistics."""
    listings = add_row_number(
        deduplicate_listings(branches), LISTING_COLUMNS, "branch_id"
    )
    joined = join_lookup(
        listings,
        compute_branch_review_stats(reviews),
        BRANCH_KEY,
        "left",
        ["branch_id"],
    )
    metrics = {
        "actual_review_count": F.zeroifnull("review_count"),
        "avg_review_rating": F.coalesce(
            round_cents(F.col("avg_rating")), round_cents(F.col("listed_rating"))
        ),
    }
    return (
        with_location_columns(joined)
        .withColumns(metrics | _audit_columns(run_time))
        .select(*schemas.DIM_BRANCH)
    )


def build_dim_date(spark: SparkSession, run_time: datetime) -> DataFrame:
    """Build the date dimension: one row per day from the start of 2013 to a year after the run."""
    date_range = F.sequence(F.lit(dates.CALENDAR_START), dates.calendar_end(run_time))
    days = spark.range(1, numPartitions=1).select(
        F.explode(date_range).alias("date_actual")
    )
    return days.withColumns(dates.calendar_attributes(F.col("date_actual"))).select(
        *schemas.DIM_DATE
    )


def build_dim_sentiment(sentiment: DataFrame, run_time: datetime) -> DataFrame:
    """Build the sentiment dimension: one row per observed label, numbered by descending score.

    Unknown labels have a null score and sort first.
    """
    label = F.col("sentiment_label")
    definitions = SENTIMENT_DEFINITIONS.items()
    score = case_when((label == name, score) for name, (_, score) in definitions)
    attributes = {
        "sentiment_id": F.row_number().over(
            Window.orderBy(score.desc_nulls_first(), label)
        ),
        "description": case_when(
            ((label == name, text) for name, (text, _) in definitions),
            UNKNOWN_SENTIMENT,
        ),
        "sentiment_score": score,
    }
    labels = sentiment.select(label).distinct().filter(label.isNotNull())
    return schemas.conform(
        labels.withColumns(attributes | _audit_columns(run_time)), schemas.DIM_SENTIMENT
    )


def build_fact_reviews(
    reviews: DataFrame,
    sentiment: DataFrame,
    review_topics: DataFrame,
    banks: DataFrame,
    branches: DataFrame,
    labels: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the fact table: one row per review and matching branch dimension row. Unmatched reviews are dropped.

    ``banks``, ``branches`` and ``labels`` are the dimension tables. Surrogate keys are resolved on narrow rows and the
    review text is joined last, so it is shuffled only once, by ``review_id``, before it fans out across listings.
    """
    review_keys = reviews.select("review_id", *BRANCH_KEY)
    for dimension, join_key, surrogate_key in (
        (banks, ["bank_name"], "bank_id"),
        (branches, BRANCH_KEY, "branch_id"),
    ):
        review_keys = join_lookup(
            review_keys,
            dimension.select(*join_key, surrogate_key),
            join_key,
            "inner",
            ["review_id"],
            reviews,
        )
    analyzed = join_sentiment(review_keys.drop(*BRANCH_KEY), sentiment).join(
        review_topics, "review_id", "left"
    )
    label_keys = labels.select("sentiment_label", "sentiment_id")
    with_sentiment_id = join_lookup(
        analyzed, label_keys, ["sentiment_label"], "left", ["review_id"], sentiment
    )
    facts = with_sentiment_id.join(reviews.select(REVIEW_COLUMNS), "review_id")
    derived_columns = {
        "date_id": dates.date_key(F.col("review_date_normalized")),
        "topic_id": F.col("primary_topic"),
        "review_length": F.length("review_text"),
        "loaded_at": dates.to_timestamp_literal(run_time),
    }
    return facts.withColumns(derived_columns).select(*schemas.FACT_REVIEWS)


def build_weighted_reviews(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Build the equivalent of :func:`denormalize_facts` from staged rows, without duplicating reviews per listing.

    A review appears once per ``city`` in its branch's listings. ``weight`` is the number of fact rows it represents.
    """
    city_weights = (
        with_location_columns(deduplicate_listings(branches))
        .groupBy(*BRANCH_KEY, "city")
        .agg(F.count("*").alias("weight"))
    )
    return join_lookup(reviews, city_weights, BRANCH_KEY, "inner", ["review_id"])


def denormalize_facts(
    facts: DataFrame, branches: DataFrame, labels: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join bank, city, sentiment label and date onto the stored facts for reporting, and add a ``weight`` of 1."""
    denormalized = facts
    for dimension, join_key, attributes in (
        (labels, "sentiment_id", ["sentiment_label"]),
        (calendar, "date_id", [F.col("date_actual").alias("review_date_normalized")]),
        (branches, "branch_id", ["bank_name", "city"]),
    ):
        denormalized = join_lookup(
            denormalized,
            dimension.select(join_key, *attributes),
            [join_key],
            "left",
            ["review_id"],
            facts,
        )
    return denormalized.fillna({"sentiment_label": NEUTRAL}).withColumn(
        "weight", F.lit(1)
    )


def _audit_columns(run_time: datetime) -> dict[str, Column]:
    return {
        "created_at": dates.to_timestamp_literal(run_time),
        "updated_at": dates.to_timestamp_literal(run_time),
    }
