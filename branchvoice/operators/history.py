"""Track changes to reviews and branches across runs.

Each ``*_changes`` function takes a stored table and the rows of one or more runs, and returns only the rows to
upsert. Merges are idempotent: a run that was already merged yields no rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.dates import date_from_age
from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.text import extract_text_prefix
from branchvoice.functions.values import hash_key
from branchvoice.operators import dedup
from branchvoice.operators.numbering import add_row_number
from branchvoice.operators.rows import first_per_key

BRANCH_KEY_COLUMNS = ["bank_name", "branch_url"]
BRANCH_VALUE_COLUMNS = ["branch_name", "address", "rating", "review_count"]
REVIEW_KEY_COLUMNS = [*BRANCH_KEY_COLUMNS, "reviewer_name", "text_start"]

REVIEW_HISTORY_FIELDS = {
    "review_key": "binary",
    **dict.fromkeys(REVIEW_KEY_COLUMNS, "string"),
    "first": "struct<run_id string, review_id bigint, posted_on date>",
    "last": "struct<run_id string, review_id bigint, rating double, review_text string>",
    "run_ids": "array<string>",
}
CURRENT_BRANCH_FIELDS = {
    "branch_key": "bigint",
    **schemas.BRANCH_FIELDS,
    "created_run_id": "string",
    "last_run_id": "string",
}
BRANCH_VERSION_FIELDS = {
    **schemas.BRANCH_FIELDS,
    "version_no": "int",
    "from_run_id": "string",
    "to_run_id": "string",
    "is_current": "boolean",
    "run_ids": "array<string>",
}


def review_history_changes(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the history rows to insert or update for ``reviews``.

    Each row stores its first and last observation and its run IDs (at most one per week). Least, greatest and union
    are order-independent and idempotent, so runs can be merged late, in parts or more than once.
    """
    derived_columns = {
        "text_start": extract_text_prefix(F.col("review_text")),
        "rating": nan_to_null(F.col("rating")),
        "posted_on": date_from_age(F.col("review_date"), F.col("scraped_at")),
    }
    observations = reviews.withColumns(derived_columns).withColumn(
        "review_key", hash_key(*REVIEW_KEY_COLUMNS)
    )
    incoming = observations.groupBy("review_key").agg(
        *[F.first(name).alias(name) for name in REVIEW_KEY_COLUMNS],
        F.min(F.struct("run_id", "review_id", "posted_on")).alias("first"),
        F.max(F.struct("run_id", "review_id", "rating", "review_text")).alias("last"),
        F.collect_set("run_id").alias("run_ids"),
    )
    merged = F.struct(
        F.least("new.first", "old.first").alias("first"),
        F.greatest("new.last", "old.last").alias("last"),
        F.sort_array(
            F.array_union("new.run_ids", F.coalesce("old.run_ids", F.array()))
        ).alias("run_ids"),
    )
    joined = (
        incoming.alias("new")
        .join(history.alias("old"), "review_key", "left")
        .withColumn("merged", merged)
    )
    changed = joined.filter(
        F.col("merged") != F.struct("old.first", "old.last", "old.run_ids")
    )
    return changed.select(
        "review_key", *[f"new.{name}" for name in REVIEW_KEY_COLUMNS], "merged.*"
    )


def flatten_review_history(history: DataFrame) -> DataFrame:
    """Flatten each review's first observation and latest values into top-level columns."""
    return history.select(
        *REVIEW_KEY_COLUMNS,
        F.col("first.review_id").alias("first_review_id"),
        F.col("first.run_id").alias("first_run_id"),
        "first.posted_on",
        F.col("last.run_id").alias("last_run_id"),
        "last.rating",
        "last.review_text",
        F.size("run_ids").alias("runs_seen"),
    )


def current_branch_changes(current: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the rows to upsert into the current branch table (SCD Type 1).

    New branches get the next available surrogate keys. Existing branches keep their keys and are updated when
    they appear in a run after ``last_run_id`` or before ``created_run_id``.
    """
    by_branch = _deduplicate_listings(branches).groupBy(*BRANCH_KEY_COLUMNS)
    incoming = by_branch.agg(
        F.min(F.struct("run_id", "listing_id")).alias("first"),
        F.max_by(
            F.struct(*BRANCH_VALUE_COLUMNS, F.col("run_id").alias("last_run_id")),
            "run_id",
        ).alias("latest"),
    )
    existing_values = F.struct(*BRANCH_VALUE_COLUMNS, "last_run_id").alias("held")
    existing = current.select(
        *BRANCH_KEY_COLUMNS, "branch_key", "created_run_id", existing_values
    )
    joined = incoming.join(existing, BRANCH_KEY_COLUMNS, "left").select("*", "first.*")
    is_newer = F.col("latest.last_run_id") > F.col("held.last_run_id")
    changed = joined.filter(
        F.col("branch_key").isNull()
        | is_newer
        | (F.col("run_id") < F.col("created_run_id"))
    )
    merged = changed.withColumns(
        {
            "created_run_id": F.least("created_run_id", "run_id"),
            "latest": F.when(~is_newer, F.col("held")).otherwise(F.col("latest")),
        }
    ).select(
        *BRANCH_KEY_COLUMNS, "branch_key", "created_run_id", "listing_id", "latest.*"
    )

    new_branches = add_row_number(
        merged.filter(F.col("branch_key").isNull()),
        ["created_run_id", "listing_id"],
        "arrival",
    )
    max_key = current.agg(F.zeroifnull(F.max("branch_key"))).scalar()
    inserts = new_branches.withColumn("branch_key", F.col("arrival") + max_key)
    return (
        merged.dropna(subset="branch_key")
        .select(*CURRENT_BRANCH_FIELDS)
        .unionByName(inserts.select(*CURRENT_BRANCH_FIELDS))
    )


def branch_version_changes(versions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions that ``branches`` open, extend, close or renumber.

    Each version stores the runs that observed it, so late-arriving visits can be placed in order. Versions that
    ended before the earliest incoming run are skipped, so a branch's window holds only one row per remaining run.
    """
    earliest_run_id = branches.agg(F.min("run_id")).scalar()
    affected_versions = versions.filter(
        F.col("is_current") | (F.col("to_run_id") >= earliest_run_id)
    )
    existing_runs = affected_versions.select(
        *BRANCH_KEY_COLUMNS,
        *BRANCH_VALUE_COLUMNS,
        F.explode("run_ids").alias("run_id"),
        F.struct(*BRANCH_VERSION_FIELDS).alias("stored"),
    )
    incoming = _deduplicate_listings(branches).select(
        *BRANCH_KEY_COLUMNS, *BRANCH_VALUE_COLUMNS, "run_id"
    )
    observations = existing_runs.unionByName(incoming, allowMissingColumns=True)

    branch_window = Window.partitionBy(*BRANCH_KEY_COLUMNS).orderBy(
        "run_id", F.col("stored").isNull()
    )
    is_already_merged = F.col("run_id").eqNullSafe(F.lag("run_id").over(branch_window))
    timeline = observations.withColumn("merged_before", is_already_merged).filter(
        ~F.col("merged_before")
    )
    tracked_values = F.struct(*BRANCH_VALUE_COLUMNS)
    flagged = timeline.withColumn(
        "opens", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(branch_window))
    )
    version_offset = (
        F.coalesce(
            F.min("stored.version_no").over(Window.partitionBy(*BRANCH_KEY_COLUMNS)),
            F.lit(1),
        )
        - 1
    )
    numbered = flagged.withColumn(
        "version_no",
        (version_offset + F.count_if("opens").over(branch_window)).cast("int"),
    )

    rebuilt_versions = numbered.groupBy(
        *BRANCH_KEY_COLUMNS, "version_no", *BRANCH_VALUE_COLUMNS
    ).agg(
        F.min("run_id").alias("from_run_id"),
        F.sort_array(F.collect_list("run_id")).alias("run_ids"),
        F.min_by("stored", "run_id").alias("stored"),
    )
    next_start = F.lead("from_run_id").over(
        Window.partitionBy(*BRANCH_KEY_COLUMNS).orderBy("version_no")
    )
    with_validity = rebuilt_versions.withColumns(
        {"to_run_id": next_start, "is_current": next_start.isNull()}
    )
    return with_validity.filter(
        ~F.struct(*BRANCH_VERSION_FIELDS).eqNullSafe(F.col("stored"))
    ).select(*BRANCH_VERSION_FIELDS)


def _deduplicate_listings(branches: DataFrame) -> DataFrame:
    return dedup.first_listings(branches.dropna(subset=BRANCH_KEY_COLUMNS))


def diff_consecutive_visits(reviews: DataFrame) -> DataFrame:
    """Count the named reviewers whose review was added, removed, edited or unchanged since the previous visit.

    A branch's first visit yields no row. Reviews are compared per branch and reviewer, which spreads a large branch
    over many tasks. Only the per-visit counts are partitioned by branch alone.
    """
    named_reviews = reviews.dropna(subset=BRANCH_KEY_COLUMNS).filter(
        dedup.has_named_reviewer()
    )
    content = F.struct(nan_to_null(F.col("rating")), "review_text").alias("content")
    observations = named_reviews.select(
        *dedup.VISIT_KEY, "reviewer_name", "review_id", content
    )
    deduplicated = first_per_key(
        observations, [*BRANCH_KEY_COLUMNS, "reviewer_name", "run_id"], ["review_id"]
    )

    reviewer_window = Window.partitionBy(*BRANCH_KEY_COLUMNS, "reviewer_name").orderBy(
        "run_id"
    )
    is_edited = F.lag("content").over(reviewer_window) != F.col("content")
    compared = deduplicated.withColumns(
        {"last_seen": F.lag("run_id").over(reviewer_window), "edited": is_edited}
    )
    counts_by_last_seen = compared.groupBy(
        *BRANCH_KEY_COLUMNS, "run_id", "last_seen"
    ).agg(F.count("*").alias("reviewers"), F.count_if("edited").alias("edited"))
    visits = counts_by_last_seen.groupBy(*BRANCH_KEY_COLUMNS, "run_id").agg(
        F.sum("reviewers").alias("present"),
        F.max(F.struct("last_seen", "reviewers", "edited")).alias("most_recent"),
    )

    branch_window = Window.partitionBy(*BRANCH_KEY_COLUMNS).orderBy("run_id")
    with_previous = visits.withColumns(
        {
            "previous_run_id": F.lag("run_id").over(branch_window),
            "present_before": F.lag("present").over(branch_window),
        }
    )
    # A reviewer missing from the previous visit counts as added, even if seen in an earlier one.
    overlap = F.when(
        F.col("most_recent.last_seen") == F.col("previous_run_id"), F.col("most_recent")
    )
    retained_count = F.zeroifnull(overlap["reviewers"])
    edited_count = F.zeroifnull(overlap["edited"])
    return with_previous.filter(F.col("previous_run_id").isNotNull()).select(
        *BRANCH_KEY_COLUMNS,
        "run_id",
        "previous_run_id",
        (F.col("present") - retained_count).alias("added"),
        (F.col("present_before") - retained_count).alias("removed"),
        edited_count.alias("edited"),
        (retained_count - edited_count).alias("unchanged"),
    )
