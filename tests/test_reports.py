"""Test report and quality queries on small inputs against hand-calculated results."""

from datetime import date, datetime

import pytest

from branchvoice.queries import quality, reports
from tests.tables import (
    RUNS,
    WORD_LISTS,
    make_listing,
    make_lookup,
    make_review,
    write_tables,
)

GOOD = "good service here"
BAD = "bad service here"
PLAIN = "the service here"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query,
        columns: str,
        reviews: list[dict],
        listings=(make_listing(1),),
        lookups=(make_lookup(1),),
    ) -> list[tuple]:
        raw_reviews = [
            make_review(n, **overrides) for n, overrides in enumerate(reviews)
        ]
        tables = {
            "raw_reviews": raw_reviews,
            "raw_branches": listings,
            "place_details": lookups,
            **WORD_LISTS,
        }
        result_df = query(spark, write_tables(tmp_path, tables))
        return [
            tuple(row)
            for row in result_df.select(columns.split())
            .orderBy(columns.split())
            .collect()
        ]

    return run_query


def review_fields_on(day: str, **overrides) -> dict:
    return {
        "scraped_at": datetime.fromisoformat(day),
        "review_date": "today",
        **overrides,
    }


def test_rolling_12_month_window_uses_calendar_months_not_rows(run):
    reviews = [
        review_fields_on("2024-01-31", rating=5.0),
        review_fields_on("2024-12-01", rating=1.0, review_text=BAD),
        review_fields_on("2024-12-09", rating=0.0),
        review_fields_on("2025-01-01", rating=2.0),
    ]
    columns = "month_start reviews negative_share reviews_12m avg_rating_12m"
    assert run(reports.bank_monthly_trend, columns, reviews) == [
        (date(2024, 1, 1), 1, 0.0, 1, 5.0),
        (date(2024, 12, 1), 2, 0.5, 3, 3.0),
        (date(2025, 1, 1), 1, 0.0, 3, 1.5),
    ]


def test_rating_decline_of_exactly_one_star_is_reported(run):
    def make_branch_reviews(
        url: str, earlier_ratings: list[int], recent_ratings: list[int]
    ) -> list[dict]:
        dated_ratings = [("2024-06-04", rating) for rating in earlier_ratings] + [
            ("2024-06-05", rating) for rating in recent_ratings
        ]
        return [
            review_fields_on(day, branch_url=url, rating=float(rating))
            for day, rating in dated_ratings
        ]

    reviews = [
        *make_branch_reviews("exact", [5, 5, 5, 4, 4], [4, 4, 4, 3, 3]),
        *make_branch_reviews("less", [5, 5, 5, 4, 4], [4, 4, 4, 4, 3]),
        *make_branch_reviews("few", [5] * 5, [1] * 4),
    ]
    assert run(
        reports.branch_rating_declines, "branch_url earlier_rating decline", reviews
    ) == [("exact", 4.6, 1.0)]


def test_tied_banks_share_rank_and_year_change_is_null_without_prior_year(run):
    listings = [make_listing(n, bank_name=bank) for n, bank in enumerate("ABC")]
    review_specs = [
        ("A", 2024, BAD),
        ("B", 2023, BAD),
        ("A", 2025, GOOD),
        ("B", 2025, GOOD),
        ("C", 2025, BAD),
    ]
    reviews = [
        review_fields_on(f"{year}-03-01", bank_name=bank, review_text=text)
        for bank, year, text in review_specs
    ]
    columns = "year fiscal_quarter bank_name bank_rank year_change"
    actual = run(reports.fiscal_quarter_scorecard, columns, reviews, listings)
    assert actual[2:] == [
        (2025, "Q2", "A", 1, 2.0),
        (2025, "Q2", "B", 1, None),
        (2025, "Q2", "C", 3, None),
    ]


def test_branch_ranking_breaks_rating_ties_by_review_count(run):
    branch_stats = {"u1": (10, 4.0), "u2": (11, 4.0), "u3": (10, 2.0), "u4": (9, 5.0)}
    listings = [make_listing(n, branch_url=url) for n, url in enumerate(branch_stats)]
    reviews = [
        {"branch_url": url, "rating": rating}
        for url, (count, rating) in branch_stats.items()
        for _ in range(count)
    ]
    actual = run(
        reports.branch_ranking_by_city,
        "list_name place branch_url",
        reviews,
        listings,
        [],
    )
    assert [url for _, _, url in actual] == ["u2", "u1", "u3", "u3", "u2", "u1"]


def test_cube_counts_distinct_reviewers_and_each_review_once_per_listing(run):
    reviews = [
        review_fields_on("2024-05-01", reviewer_name="Sam", rating=5.0),
        review_fields_on("2025-05-01", reviewer_name="Sam", rating=2.0),
    ]
    columns = "rollup_level city review_year reviews reviewers avg_rating"
    actual = run(
        reports.bank_city_cube,
        columns,
        reviews,
        [make_listing(1), make_listing(2, rating=3.0)],
    )
    assert len(actual) == 12
    assert (actual[0], actual[-1]) == (
        (0, "Rabat", 2024, 2, 1, 5.0),
        (7, None, None, 4, 1, 3.5),
    )


def test_calendar_includes_days_without_reviews(run):
    reviews = [
        review_fields_on("2013-01-02", rating=2.0),
        review_fields_on("2013-01-02", rating=0.0),
        review_fields_on("2012-12-31"),
    ]
    actual = run(reports.review_calendar, "date_id reviews avg_rating", reviews)
    assert actual[:2] == [(20130101, 0, None), (20130102, 2, 2.0)]


def test_tied_labels_are_ranked_by_name(run):
    reviews = [
        {"review_text": text, "rating": 3.0} for text in (GOOD, BAD, PLAIN, "too short")
    ]
    assert run(
        quality.sentiment_distribution,
        "frequency_rank sentiment_label percentage",
        reviews,
    ) == [
        (1, "negative", 33.33),
        (2, "neutral", 33.33),
        (3, "positive", 33.33),
    ]


def test_crawl_coverage_classifies_every_state(run):
    listed_counts = {"complete": 2, "partial": 8, "unknown": None, "missed": 3}
    listings = [
        make_listing(n, branch_url=url, review_count=count)
        for n, (url, count) in enumerate(listed_counts.items())
    ]
    reviews = [
        {"branch_url": url}
        for url in ("complete", "partial", "unknown", "unlisted") * 2
    ]
    expected_coverage = {
        "complete": 1.0,
        "missed": 0.0,
        "partial": 0.25,
        "unknown": None,
        "unlisted": None,
    }
    actual = run(quality.crawl_coverage, "branch_url state coverage", reviews, listings)
    assert actual == [
        (state, state, coverage) for state, coverage in expected_coverage.items()
    ]


def test_contested_url_is_attributed_to_bank_in_branch_name(run):
    listings = [
        make_listing(n, bank_name=bank, branch_name="Atlas Gare")
        for n, bank in enumerate(["Atlas", "Rif", "Rif"])
    ]
    actual = run(
        quality.contested_branch_urls,
        "bank_name likely_owner reviews",
        [{"bank_name": "Rif"}],
        listings,
    )
    assert actual == [("Atlas", True, 0), ("Rif", False, 1)]


def test_null_bank_name_is_distinct_from_total_row(run):
    actual = run(
        quality.collection_summary,
        "run_id is_total bank_name branches reviews",
        [{}, {"bank_name": None}],
    )
    assert actual == [
        (RUNS[0], False, None, 0, 1),
        (RUNS[0], False, "Bank A", 1, 1),
        (RUNS[0], True, None, 1, 2),
    ]
