"""Constraints and default values for the staging tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.dates import to_timestamp_ntz_literal
from branchvoice.functions.values import case_when
from branchvoice.operators.dedup import ANONYMOUS
from branchvoice.operators.numbering import add_row_number_by_id

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Constraints:
    """Not-null and maximum-length constraints on a table's columns."""

    required: tuple[str, ...]
    max_lengths: dict[str, int]

    def violations(self) -> dict[str, Column]:
        """Map each rule name to a predicate that is true when a row violates the rule."""
        null_checks = {f"{name}_null": F.col(name).isNull() for name in self.required}
        return null_checks | {
            f"{name}_too_long": F.length(name) > limit
            for name, limit in self.max_lengths.items()
        }

    def are_met(self) -> Column:
        return case_when(
            [(is_violated, False) for is_violated in self.violations().values()],
            default=True,
        )

    def reason(self) -> Column:
        """Return the comma-separated names of all rules that a row violates."""
        return F.concat_ws(
            ", ",
            *[
                F.when(is_violated, rule)
                for rule, is_violated in self.violations().items()
            ],
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.are_met()).withColumn("reason", self.reason())


BRANCH_CONSTRAINTS = Constraints(
    ("bank_name", "branch_name"), {"bank_name": 255, "branch_name": 255}
)
REVIEW_CONSTRAINTS = Constraints(
    ("bank_name", "branch_name"),
    {"bank_name": 255, "branch_name": 255, "reviewer_name": 255, "review_date": 100},
)

BRANCH_DEFAULTS = {"address": "", "review_count": 0}
REVIEW_DEFAULTS = {
    "branch_address": "",
    "reviewer_name": ANONYMOUS,
    "review_text": "",
    "review_year": 0,
    "review_month": 0,
}


def filter_valid_branches(enriched: DataFrame) -> DataFrame:
    """Return valid branches in staging format, using the enriched address with no fallback to the original."""
    valid = enriched.filter(BRANCH_CONSTRAINTS.are_met()).drop(
        "original_address", "phone"
    )
    return valid.withColumnRenamed("enriched_address", "address").fillna(
        BRANCH_DEFAULTS
    )


def filter_valid_reviews(cleaned: DataFrame) -> DataFrame:
    """Return valid reviews, filling missing values with defaults."""
    return cleaned.filter(REVIEW_CONSTRAINTS.are_met()).fillna(REVIEW_DEFAULTS)


def stage_branches(enriched: DataFrame, run_time: datetime) -> DataFrame:
    """Build the ``stg_branches`` table."""
    numbered = add_row_number_by_id(filter_valid_branches(enriched), "listing_id", "id")
    return numbered.withColumn("loaded_at", to_timestamp_ntz_literal(run_time)).select(
        *schemas.STG_BRANCHES
    )


def stage_reviews(cleaned: DataFrame, run_time: datetime) -> DataFrame:
    """Build the ``stg_reviews`` table."""
    numbered = add_row_number_by_id(filter_valid_reviews(cleaned), "review_id", "id")
    return numbered.withColumn("loaded_at", to_timestamp_ntz_literal(run_time)).select(
        *schemas.STG_REVIEWS
    )


def preview_branches(staged: DataFrame) -> DataFrame:
    return _first_rows(staged).select(
        "id", "bank_name", "branch_name", "address", "rating"
    )


def preview_reviews(staged: DataFrame) -> DataFrame:
    text_length = F.length("review_text").alias("text_length")
    return _first_rows(staged).select(
        "id", "bank_name", "rating", "review_year", text_length
    )


def _first_rows(staged: DataFrame) -> DataFrame:
    """Return the first rows by ``id``. IDs are consecutive, so a filter finds them and enables file skipping."""
    return staged.filter(F.col("id") <= PREVIEW_ROWS).orderBy("id").limit(PREVIEW_ROWS)
