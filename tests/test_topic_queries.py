"""Test properties that any well-fitted topic model of the reviews should have, as there is no exact expected output."""

from collections import Counter, defaultdict

import pytest
from branchvoice.queries import topics as queries
from branchvoice.queries.sentiment import ANALYZED_REVIEWS_SQL
from branchvoice.session import run_concurrently
from tests.compare import to_records, run_sql

TOPIC_ASSIGNMENT_QUERIES = (
    "topics_by_sentiment",
    "assign_review_topics",
    "topic_mix_by_bank",
    "apply_saved_topic_model",
)
MODEL_FITTING_QUERIES = (
    *TOPIC_ASSIGNMENT_QUERIES,
    "extract_topics",
    "choose_topic_count",
    "track_topics_across_runs",
)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    jobs = [
        lambda name=name: to_records(getattr(queries, name)(spark, medium_dir))
        for name in MODEL_FITTING_QUERIES
    ]
    return dict(zip(MODEL_FITTING_QUERIES, run_concurrently(spark, *jobs)))


@pytest.fixture(scope="module")
def reviews(medium_dir):
    sql = f"SELECT * FROM ({ANALYZED_REVIEWS_SQL}) WHERE length(review_text) > 20"
    return to_records(run_sql(sql, medium_dir))


@pytest.fixture(scope="module")
def holders(medium_dir):
    """Return an inverted index from each vocabulary term to the IDs of the reviews that contain it."""
    review_ids_by_term = defaultdict(set)
    for row in to_records(run_sql(queries.REVIEW_TERM_COUNTS_SQL, medium_dir)):
        review_ids_by_term[row["term"]].add(row["review_id"])
    return review_ids_by_term


@pytest.mark.parametrize(("name", "slices"), [("extract_topics", {"all": 15})])
def test_top_topic_terms_co_occur(results, reviews, holders, name, slices):
    topics = results[name]
    assert Counter(topic["sentiment_filter"] for topic in topics) == slices
    top_term_pairs = [
        topic["top_words"].split(", ")[:2]
        for topic in topics
        if topic["sentiment_filter"] == "all"
    ]
    lifts = [
        len(holders[a] & holders[b])
        * len(reviews)
        / (len(holders[a]) * len(holders[b]))
        for a, b in top_term_pairs
    ]
    assert len({top_term for top_term, _ in top_term_pairs}) >= 8
    assert sum(lift >= 3 for lift in lifts) >= 6


@pytest.mark.parametrize("label", ["positive", "negative"])
def test_top_topic_terms_co_occur_within_each_sentiment(
    results, reviews, medium_dir, label
):
    label_review_ids = {
        row["review_id"] for row in reviews if row["sentiment_label"] == label
    }
    review_ids_by_term = defaultdict(set)
    for row in to_records(run_sql(queries.TERM_OCCURRENCES_SQL, medium_dir)):
        review_ids_by_term[row["term"]] |= {row["review_id"]} & label_review_ids
    topics = [
        topic
        for topic in results["topics_by_sentiment"]
        if topic["sentiment_filter"] == label
    ]
    top_term_pairs = [topic["top_words"].split(", ")[:2] for topic in topics]
    lifts = [
        len(review_ids_by_term[a] & review_ids_by_term[b])
        * len(label_review_ids)
        / (len(review_ids_by_term[a]) * len(review_ids_by_term[b]))
        for a, b in top_term_pairs
    ]
    assert len({top_term for top_term, _ in top_term_pairs}) >= 5
    assert sum(lift >= 3 for lift in lifts) >= 3


def test_recommends_smallest_model_within_perplexity_tolerance(results):
    candidates = sorted(
        results["choose_topic_count"], key=lambda row: row["topic_count"]
    )
    assert [row["topic_count"] for row in candidates] == [5, 10, 15, 20]
    assert len({row["held_out_terms"] for row in candidates}) == 1 and all(
        row["perplexity"] > 1 for row in candidates
    )
    within_tolerance = [
        row
        for row in candidates
        if row["perplexity"] <= 1.01 * min(row["perplexity"] for row in candidates)
    ]
    assert [row for row in candidates if row["recommended"]] == within_tolerance[:1]


def test_topics_are_tracked_for_every_run(results, reviews):
    run_ids = sorted({row["run_id"] for row in reviews})
    active_topics = [
        row
        for row in results["track_topics_across_runs"]
        if row["status"] != "vanished"
    ]
    assert Counter(row["run_id"] for row in active_topics) == dict.fromkeys(run_ids, 15)
    assert {row["run_id"] for row in active_topics if row["status"] == "initial"} == {
        run_ids[0]
    }
    matched_topics = [
        row for row in active_topics if row["status"] not in ("initial", "new")
    ]
    assert matched_topics and all(
        0.5 <= row["similarity"] <= 1 and row["matched_run_id"] < row["run_id"]
        for row in matched_topics
    )


def test_reviews_contain_top_words_of_assigned_topic(results, reviews, holders):
    assignments = results["assign_review_topics"]
    assert sorted(row["review_id"] for row in assignments) == sorted(
        row["review_id"] for row in reviews
    )
    assert len({row["primary_topic"] for row in assignments}) >= 8
    match_count = sum(
        any(row["review_id"] in holders[term] for term in row["top_words"].split(", "))
        for row in assignments
    )
    assert match_count >= 0.9 * len(set().union(*holders.values()))


def test_review_counts_by_topic_sum_to_bank_totals(results, reviews):
    for bank, review_count in Counter(row["bank_name"] for row in reviews).items():
        topic_mix = [
            row for row in results["topic_mix_by_bank"] if row["bank_name"] == bank
        ]
        negative_count = sum(
            row["bank_name"] == bank and row["sentiment_label"] == "negative"
            for row in reviews
        )
        assert sorted(row["topic_id"] for row in topic_mix) == list(range(15))
        assert (
            sum(row["reviews"] for row in topic_mix)
            == topic_mix[0]["bank_reviews"]
            == review_count
        )
        assert (
            sum(row["negative"] for row in topic_mix)
            == topic_mix[0]["bank_negative"]
            == negative_count
        )


def test_saved_model_flags_new_reviews_and_assigns_varied_topics(results, reviews):
    latest_run_id = max(row["run_id"] for row in reviews)
    new_reviews = [row for row in results["apply_saved_topic_model"] if row["is_new"]]
    assert {row["review_id"] for row in new_reviews} == {
        row["review_id"] for row in reviews if row["run_id"] == latest_run_id
    }
    assert len({row["primary_topic"] for row in new_reviews}) >= 8


@pytest.mark.parametrize(
    "name", [*TOPIC_ASSIGNMENT_QUERIES, "extract_topics", "track_topics_across_runs"]
)
def test_empty_input_produces_no_topics(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
