"""Property tests for invariants that must hold for any input."""

import calendar
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchvoice.operators import cleaning, dedup
from branchvoice.queries.catalog import discover_queries
from branchvoice.sources.inputs import InputTables
from tests.compare import assert_same_rows, to_records
from tests.tables import make_review, table

RELATIVE_DATE_STRATEGY = st.tuples(
    st.datetimes(),
    st.integers(0, 100) | st.integers(0, 10**11),
    st.sampled_from(["year", "month", "week", "day", "hour", "minute"]),
)
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "-->",
    "<![",
    "<?",
    "<script>",
    '"',
    "'",
    "&#",
    "9" * 5000,
    "</div>",
    "<div ",
    "\0",
]


def reference_review_date(scraped_at: datetime, amount: int, unit: str) -> date | None:
    try:
        if unit not in ("year", "month"):
            return (scraped_at - timedelta(**{f"{unit}s": amount})).date()
        year, month = divmod(
            scraped_at.year * 12
            + scraped_at.month
            - 1
            - amount * (12 if unit == "year" else 1),
            12,
        )
        return date(
            year,
            month + 1,
            min(scraped_at.day, calendar.monthrange(year, month + 1)[1]),
        )
    except (OverflowError, ValueError):
        return None


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(ages=st.lists(RELATIVE_DATE_STRATEGY, min_size=60, max_size=60))
def test_relative_dates_match_python_reference(spark, ages):
    rows = [
        make_review(n, scraped_at=scraped_at, review_date=f"{amount} {unit}s ago")
        for n, (scraped_at, amount, unit) in enumerate(ages)
    ]
    normalized_rows = to_records(
        cleaning.with_review_dates(table(spark, "raw_reviews", rows))
    )
    assert [row["review_date_normalized"] for row in normalized_rows] == [
        reference_review_date(*age) for age in ages
    ]


@pytest.mark.parametrize(
    ("name", "keep_first"),
    [("raw_branches", dedup.first_listings), ("raw_reviews", dedup.first_reviews)],
)
def test_deduplication_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir, name, keep_first
):
    raw_df = InputTables(spark, awkward_dir).read(name)
    deduplicated_df = keep_first(raw_df)
    assert_same_rows(keep_first(raw_df.repartition(7)), deduplicated_df)
    assert_same_rows(
        keep_first(deduplicated_df.drop("copies")).drop("copies"),
        deduplicated_df.drop("copies"),
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in discover_queries().items()
        if f"| `{name}` | {query.purpose} |" not in docs_text
    ] == []
