"""Tables that persist across weekly reloads. Runs are merged in one at a time, or in bulk for a backfill."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.operators import cleaning, history, lasting_facts, staging
from branchvoice.session import run_concurrently
from branchvoice.sources.increments import UpsertTable


@dataclass(frozen=True)
class MergedTable:
    """A persisted table paired with the function that computes its upserts from incoming rows."""

    table: UpsertTable
    changes: Callable[[DataFrame, DataFrame], DataFrame]

    def merge(self, source_df: DataFrame) -> None:
        """Upsert the changes from ``source_df``. Merges are idempotent, and a failure leaves the table unchanged."""
        self.table.write(self.changes(self.table.read(), source_df))

    def read(self) -> DataFrame:
        return self.table.read()


def review_history_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table holding the latest version of every review ever scraped. Its merge input is raw reviews."""
    table = UpsertTable(spark, path, history.REVIEW_HISTORY_FIELDS, ("review_key",))
    return MergedTable(table, history.review_history_changes)


def current_branches_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of each branch's latest values and stable surrogate key. Its merge input is raw branches."""
    table = UpsertTable(
        spark, path, history.CURRENT_BRANCH_FIELDS, tuple(history.BRANCH_KEY_COLUMNS)
    )
    return MergedTable(table, history.current_branch_changes)


def branch_versions_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the SCD Type 2 table of branch versions and their valid run ranges. Its merge input is raw branches."""
    table = UpsertTable(
        spark,
        path,
        history.BRANCH_VERSION_FIELDS,
        (*history.BRANCH_KEY_COLUMNS, "version_no"),
    )
    return MergedTable(table, history.branch_version_changes)


@dataclass(frozen=True)
class IncrementalWarehouse:
    """Incrementally maintains the current branch, branch version and review fact tables under ``folder``."""

    spark: SparkSession
    folder: str

    def update(
        self, branches: DataFrame, reviews: DataFrame, lexicon: DataFrame
    ) -> None:
        """Merge raw rows from one or more runs, branches first. On failure the facts are unchanged; retry the call."""
        current_table = current_branches_table(
            self.spark, f"{self.folder}/current_branches"
        )
        versions_table = branch_versions_table(
            self.spark, f"{self.folder}/branch_versions"
        )
        run_concurrently(
            self.spark,
            lambda: current_table.merge(branches),
            lambda: versions_table.merge(branches),
        )

        observations = lasting_facts.aggregate_review_observations(
            staging.filter_valid_reviews(cleaning.clean_reviews(reviews)), lexicon
        )
        timelines = lasting_facts.build_branch_timelines(
            current_table.read(), versions_table.read()
        )
        (min_branch_run_id,) = branches.agg(F.min("run_id")).first()
        self._table.write(
            lasting_facts.compute_fact_upserts(
                self._table.read(), observations, timelines, min_branch_run_id
            )
        )

    def facts(self) -> DataFrame:
        return lasting_facts.flatten(self._table.read())

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/facts",
            lasting_facts.INCREMENTAL_FACT_FIELDS,
            ("review_key",),
        )
