"""Incremental review fact table, upserted by each weekly run: one row per review, with a stable branch key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.dates import date_key
from branchvoice.functions.text import extract_text_prefix
from branchvoice.functions.values import hash_key
from branchvoice.operators import sentiment
from branchvoice.operators.history import BRANCH_KEY_COLUMNS, REVIEW_KEY_COLUMNS
from branchvoice.operators.partitioning import join_lookup
from branchvoice.sources import scratch

# Early-arriving facts are stored with a null branch_key and version_no until a run lists their branch.
INCREMENTAL_FACT_FIELDS = {
    "review_key": "binary",
    **dict.fromkeys(BRANCH_KEY_COLUMNS, "string"),
    "first": "struct<run_id string, review_id bigint, date_id int>",
    "last": (
        "struct<run_id string, review_id bigint, rating double, review_text string, sentiment_label string, "
        "polarity_score double>"
    ),
    "branch_key": "bigint",
    "version_no": "int",
}


def aggregate_review_observations(
    staged_reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each review's first and last observation, with sentiment for the last.

    Rows with a null bank name or branch URL are dropped.
    """
    scored = sentiment.with_sentiment_label(
        staged_reviews.dropna(subset=BRANCH_KEY_COLUMNS), lexicon
    )
    keyed = scored.withColumn(
        "text_start", extract_text_prefix(F.col("review_text"))
    ).withColumn("review_key", hash_key(*REVIEW_KEY_COLUMNS))
    date_id = date_key(F.col("review_date_normalized")).alias("date_id")
    polarity = F.when(sentiment.is_scorable(), F.col("polarity_score")).alias(
        "polarity_score"
    )
    return keyed.groupBy("review_key", *BRANCH_KEY_COLUMNS).agg(
        F.min(F.struct("run_id", "review_id", date_id)).alias("first"),
        F.max(
            F.struct(
                "run_id",
                "review_id",
                "rating",
                "review_text",
                "sentiment_label",
                polarity,
            )
        ).alias("last"),
    )


def build_branch_timelines(
    current_branches: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each branch's surrogate key and the start run IDs of its versions (at most one per week)."""
    version_starts = versions.groupBy(*BRANCH_KEY_COLUMNS).agg(
        F.collect_list("from_run_id").alias("version_starts")
    )
    return current_branches.select(*BRANCH_KEY_COLUMNS, "branch_key").join(
        version_starts, BRANCH_KEY_COLUMNS
    )


def compute_fact_upserts(
    facts: DataFrame,
    observations: DataFrame,
    timelines: DataFrame,
    earliest_listing_run_id: str | None,
) -> DataFrame:
    """Return the facts to upsert: new or changed reviews, and existing ones whose branch key or version changed.

    New listings can only affect facts with no branch key and, if the listings arrive late, facts first seen in or
    after ``earliest_listing_run_id``.
    """
    needs_lookup = F.col("branch_key").isNull() | (
        F.col("first.run_id") >= F.lit(earliest_listing_run_id)
    )
    existing = facts.select(
        "review_key",
        needs_lookup.alias("is_open"),
        F.struct(*INCREMENTAL_FACT_FIELDS).alias("old"),
    )
    candidates = observations.join(existing, "review_key", "full").filter(
        F.col("first").isNotNull() | F.col("is_open")
    )
    merged = candidates.select(
        "review_key",
        *[F.coalesce(name, f"old.{name}").alias(name) for name in BRANCH_KEY_COLUMNS],
        F.least("first", "old.first").alias("first"),
        F.greatest("last", "old.last").alias("last"),
        "old",
    )
    num_started_versions = F.size(
        F.filter("version_starts", lambda run_id: run_id <= F.col("first.run_id"))
    )
    version_no = F.when(
        F.col("branch_key").isNotNull(), F.greatest(num_started_versions, F.lit(1))
    )
    joined = join_lookup(
        scratch.stored(merged), timelines, BRANCH_KEY_COLUMNS, "left", ["review_key"]
    )
    changed = joined.withColumn("version_no", version_no).filter(
        ~F.struct(*INCREMENTAL_FACT_FIELDS).eqNullSafe(F.col("old"))
    )
    return changed.select(*INCREMENTAL_FACT_FIELDS)


def flatten(facts: DataFrame) -> DataFrame:
    """Flatten the stored facts into top-level columns, dropping those with no branch key."""
    return facts.dropna(subset="branch_key").select(
        F.col("first.review_id").alias("first_review_id"),
        "branch_key",
        "version_no",
        "first.date_id",
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        *[
            f"last.{name}"
            for name in ("rating", "review_text", "sentiment_label", "polarity_score")
        ],
    )
