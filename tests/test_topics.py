import random

import pytest

from branchvoice.functions.values import create_local_df
from branchvoice.operators import topic_selection, topic_tracking
from branchvoice.schemas import TOPICS
from branchvoice.sources import scratch
from tests.tables import make_df

TOPIC_WORDS = [
    ["queue", "ticket", "waiting", "counter", "crowd", "hour"],
    ["loan", "mortgage", "rate", "credit", "file", "interest"],
    ["website", "password", "update", "login", "mobile", "code"],
]
CORPUS_SCHEMA = {
    "review_id": "bigint",
    "run_id": "string",
    "sentiment_label": "string",
    "processed_text": "string",
    "token_count": "int",
}
NO_TERMS_REVIEW_ID = -1


def make_corpus_row(review_id: int, words: list[str]) -> dict:
    label = "positive" if review_id % 3 == 0 else "negative"
    return dict(
        zip(
            CORPUS_SCHEMA,
            (review_id, f"run {review_id // 300}", label, " ".join(words), len(words)),
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where review n is sampled from topic n % 3 and only topic 0 has positive reviews."""
    rng = random.Random(5)
    rows = [
        make_corpus_row(n, rng.choices(TOPIC_WORDS[n % 3], k=12)) for n in range(600)
    ] + [make_corpus_row(NO_TERMS_REVIEW_ID, [])]
    return scratch.stored(make_df(spark, rows, CORPUS_SCHEMA))


def test_model_with_too_few_topics_is_not_recommended(corpus):
    small_model, large_model = (
        topic_selection.compare_topic_counts(corpus, (2, 6))
        .orderBy("topic_count")
        .collect()
    )
    assert small_model.held_out_terms == large_model.held_out_terms > 0
    assert 1 < large_model.perplexity < small_model.perplexity < 100
    assert (small_model.recommended, large_model.recommended) == (False, True)


def test_tracks_topic_status_across_runs(spark):
    topics_by_run = {
        "1": ["queue ticket", "loan rate", "card pin", "parking street"],
        "2": [
            "loan rate card pin",
            "queue ticket",
            "queue ticket crowd",
            "website login",
        ],
        "3": ["parking street", "queue ticket crowd"],
    }
    rows = [
        {
            "run_id": run_id,
            "topic_id": topic_id,
            "top_words": words,
            "word_weights": dict.fromkeys(words.split(), 2.0),
        }
        for run_id, run_topics in topics_by_run.items()
        for topic_id, words in enumerate(run_topics)
    ]
    topic_rows = [{**row, "sentiment_filter": "all"} for row in rows]
    tracked_df = topic_tracking.track_topics(create_local_df(spark, topic_rows, TOPICS))
    later_runs_df = tracked_df.filter("status != 'initial'").select(
        "run_id", "top_words", "status", "matched_run_id"
    )
    assert sorted(later_runs_df.collect()) == [
        ("2", "loan rate card pin", "merged", "1"),
        ("2", "parking street", "vanished", "1"),
        ("2", "queue ticket", "continued", "1"),
        ("2", "queue ticket crowd", "split", "1"),
        ("2", "website login", "new", None),
        ("3", "loan rate card pin", "vanished", "2"),
        ("3", "parking street", "returned", "1"),
        ("3", "queue ticket crowd", "merged", "2"),
        ("3", "website login", "vanished", "2"),
    ]
