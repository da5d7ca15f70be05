"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from branchvoice.queries.catalog import discover_queries
from branchvoice.queries.views import DerivedViews
from tests.compare import get_physical_plan

EXPECTED_SHUFFLES = {
    "normalize_review_dates": 0,
    "sentiment_scores": 0,
    "preprocess_review_text": 0,
    "review_term_counts": 0,
    "read_review_exports": 0,
    "extract_review_candidates": 1,
    "dedup_reviews": 1,
    "topic_vocabulary": 1,
    "branch_rating_declines": 1,
    "bank_monthly_trend": 2,
    "crawl_coverage": 2,
}


@pytest.fixture
def plan_of(spark, small_dir, setting):
    def get_query_plan(name: str) -> str:
        with setting("spark.sql.maxMetadataStringLength", "1000"):
            return get_physical_plan(discover_queries()[name].run(spark, small_dir))

    return get_query_plan


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_shuffle_count(plan_of, name):
    assert plan_of(name).count("Exchange ") == EXPECTED_SHUFFLES[name]


@pytest.mark.parametrize(
    "name",
    ["search_targets", "export_inventory", "learn_word_polarity", "bank_city_cube"],
)
def test_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["sentiment_distribution", "bank_monthly_trend", "fiscal_quarter_scorecard"]
)
def test_text_is_tokenized_once(plan_of, name):
    assert plan_of(name).count("regexp_extract_all(lower(") == 1


def test_sentiment_and_preprocessing_share_tokenization(spark, small_dir):
    views = DerivedViews(spark, small_dir)
    corpus_df = views.corpus(views.analyzed_reviews()).select(
        "sentiment_label", "processed_text"
    )
    assert get_physical_plan(corpus_df).count("regexp_extract_all(lower(") == 1


def test_page_filter_is_pushed_down_and_html_is_parsed_once(plan_of):
    plan = plan_of("resolve_review_fields")
    assert "EqualTo(kind,reviews)" in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "html" not in next(line for line in plan.splitlines() if "Exchange" in line)


@pytest.mark.parametrize(
    "name",
    ["normalize_review_dates", "crawl_coverage", "shared_reviewers_between_banks"],
)
def test_review_text_column_is_pruned_when_unused(plan_of, name):
    assert "review_text" not in plan_of(name)
