"""Queries that track changes to reviews and branches across weekly runs."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import history
from branchvoice.operators.rows import is_latest_run
from branchvoice.plans import merge
from branchvoice.queries.cleaning import (
    COLLECTED_REVIEWS_SQL,
    DATED_REVIEWS_SQL,
    DEDUP_BRANCHES_SQL,
)
from branchvoice.queries.sentiment import LABELLED_REVIEWS_SQL
from branchvoice.queries.views import DerivedViews
from branchvoice.sources import scratch
from branchvoice.sources.inputs import InputTables

LISTING_PER_RUN_SQL = f"SELECT * FROM ({DEDUP_BRANCHES_SQL}) WHERE bank_name IS NOT NULL AND branch_url IS NOT NULL"


def _merge_all_runs(table: merge.MergedTable, source_df: DataFrame) -> DataFrame:
    """Backfill earlier runs in one merge (equivalent to merging them sequentially), then merge the latest run."""
    is_latest = is_latest_run(source_df)
    table.merge(source_df.filter(~is_latest))
    table.merge(source_df.filter(is_latest))
    return table.read()


def merge_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into the review history and return the latest version of each review.

    Reviews are keyed by branch, reviewer and text prefix, and are retained after they are removed from the site.
    """
    table = merge.review_history_table(
        spark, scratch.new_scratch_path(spark, "review_history")
    )
    return history.flatten_review_history(
        _merge_all_runs(table, InputTables(spark, data_dir).read("raw_reviews"))
    )


MERGE_REVIEW_HISTORY_SQL = f"""
SELECT bank_name, branch_url, reviewer_name, left(coalesce(review_text, ''), 50) AS text_start,
       first(review_id ORDER BY run_id, review_id) AS first_review_id, min(run_id) AS first_run_id,
       first(review_date_normalized ORDER BY run_id, review_id) AS posted_on, max(run_id) AS last_run_id,
       last(rating ORDER BY run_id, review_id) AS rating, last(review_text ORDER BY run_id, review_id) AS review_text,
       count(DISTINCT run_id)::INTEGER AS runs_seen
FROM ({DATED_REVIEWS_SQL}) GROUP BY 1, 2, 3, 4
"""


def upsert_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the current branch table, keeping surrogate keys stable across refreshes.

    Keys are assigned in first-seen order. Branches missing from later runs are left unchanged.
    """
    table = merge.current_branches_table(
        spark, scratch.new_scratch_path(spark, "current_branches")
    )
    return _merge_all_runs(table, InputTables(spark, data_dir).read("raw_branches"))


UPSERT_BRANCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY min(run_id), first(listing_id ORDER BY run_id)) AS branch_key, bank_name,
       last(branch_name ORDER BY run_id) AS branch_name, branch_url, last(address ORDER BY run_id) AS address,
       last(rating ORDER BY run_id) AS rating, last(review_count ORDER BY run_id) AS review_count,
       min(run_id) AS created_run_id, max(run_id) AS last_run_id
FROM ({LISTING_PER_RUN_SQL}) GROUP BY bank_name, branch_url
"""


def branch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each branch's name, address, rating and review count.

    A version is valid from ``from_run_id`` to ``to_run_id`` (exclusive). Absence from a run does not close a version.
    """
    table = merge.branch_versions_table(
        spark, scratch.new_scratch_path(spark, "branch_versions")
    )
    return _merge_all_runs(
        table, InputTables(spark, data_dir).read("raw_branches")
    ).drop("run_ids")


BRANCH_HISTORY_SQL = f"""
WITH starts AS (
    SELECT *, (branch_name, address, rating, review_count) AS form FROM ({LISTING_PER_RUN_SQL})
    QUALIFY form IS DISTINCT FROM lag(form) OVER (PARTITION BY bank_name, branch_url ORDER BY run_id)
)
SELECT bank_name, branch_name, branch_url, address, rating, review_count,
       (row_number() OVER branch)::INTEGER AS version_no, run_id AS from_run_id,
       lead(run_id) OVER branch AS to_run_id, to_run_id IS NULL AS is_current
FROM starts WINDOW branch AS (PARTITION BY bank_name, branch_url ORDER BY run_id)
"""


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest run and return the review facts, each with a stable branch key and version.

    One row per review, dated from its first observation and scored on its latest. ``version_no`` is the branch
    version in effect when the review was first seen. The result matches a full rebuild from all runs.
    """
    tables = DerivedViews(spark, data_dir)
    warehouse = merge.IncrementalWarehouse(
        spark, scratch.new_scratch_path(spark, "history")
    )
    branches = tables.read("raw_branches")
    reviews = tables.reviews_for_text_work()
    is_latest = is_latest_run(
        branches.select("run_id").union(tables.read("raw_reviews").select("run_id"))
    )
    for run_filter in (~is_latest, is_latest):
        warehouse.update(
            branches.filter(run_filter),
            reviews.filter(run_filter),
            tables.read("lexicon"),
        )
    return warehouse.facts()


UPDATE_WAREHOUSE_SQL = f"""
WITH versions AS ({BRANCH_HISTORY_SQL}), reviews AS (
    SELECT bank_name, branch_url, first(r ORDER BY run_id, review_id) AS f, last(r ORDER BY run_id, review_id) AS l
    FROM ({LABELLED_REVIEWS_SQL}) r GROUP BY bank_name, branch_url, reviewer_name, left(review_text, 50)
)
SELECT f.review_id AS first_review_id, branch_key,
       (SELECT coalesce(max(version_no), 1) FROM versions v
        WHERE v.bank_name = r.bank_name AND v.branch_url = r.branch_url AND from_run_id <= r.f.run_id) AS version_no,
       strftime(f.review_date_normalized, '%Y%m%d')::INTEGER AS date_id, f.run_id AS first_run_id,
       l.run_id AS last_run_id, l.rating, l.review_text, l.sentiment_label,
       if(length(l.review_text) > 10, l.polarity_score, NULL) AS polarity_score
FROM reviews r JOIN ({UPSERT_BRANCHES_SQL}) USING (bank_name, branch_url)
"""


def review_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews added, removed or edited between consecutive visits to each branch.

    One row per visit, excluding each branch's first. Reviews are matched by reviewer, so anonymous ones are ignored.
    """
    return history.diff_consecutive_visits(
        InputTables(spark, data_dir).read("raw_reviews")
    )


REVIEW_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH kept AS (
    SELECT bank_name, branch_url, run_id, reviewer_name, (rating, review_text) AS content FROM ({COLLECTED_REVIEWS_SQL})
    WHERE bank_name IS NOT NULL AND branch_url IS NOT NULL AND reviewer_name NOT IN ('', 'Anonymous')
    QUALIFY review_id = min(review_id) OVER (PARTITION BY run_id, bank_name, branch_url, reviewer_name)
), visits AS (
    SELECT *, lag(run_id) OVER (PARTITION BY bank_name, branch_url ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT bank_name, branch_url, run_id FROM kept) QUALIFY previous_run_id IS NOT NULL
), later AS (
    SELECT * FROM visits JOIN kept USING (bank_name, branch_url, run_id)
), earlier AS (
    SELECT * FROM visits JOIN (SELECT * RENAME (run_id AS previous_run_id) FROM kept)
    USING (bank_name, branch_url, previous_run_id)
)
SELECT bank_name, branch_url, run_id, previous_run_id,
       count(*) FILTER (earlier.content IS NULL) AS added, count(*) FILTER (later.content IS NULL) AS removed,
       count(*) FILTER (earlier.content IS DISTINCT FROM later.content) - added - removed AS edited,
       count(*) - added - removed - edited AS unchanged
FROM later FULL JOIN earlier USING (bank_name, branch_url, run_id, previous_run_id, reviewer_name)
GROUP BY 1, 2, 3, 4
"""
