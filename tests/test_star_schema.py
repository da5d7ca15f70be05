import pytest

from branchvoice import schemas
from branchvoice.functions.dates import to_timestamp_literal
from branchvoice.operators import cleaning, sentiment, staging, star_schema
from branchvoice.sources import scratch
from tests.compare import get_shuffled_columns
from tests.tables import RUN_TIME, make_df, make_listing, make_review, table, word_lists


def build_star_schema(spark, listings: list[dict], reviews: list[dict]):
    """Build the bank dimension, branch dimension and fact table from the given raw rows."""
    staged_branches_df = staging.filter_valid_branches(
        table(spark, "raw_branches", listings)
    )
    staged_reviews_df = staging.filter_valid_reviews(
        cleaning.clean_reviews(table(spark, "raw_reviews", reviews))
    )
    scores_df = sentiment.analyze(staged_reviews_df, word_lists(spark).lexicon).select(
        *schemas.SENTIMENT_ANALYSIS
    )
    dim_bank_df, dim_branch_df = (
        build_dim(staged_branches_df, staged_reviews_df, RUN_TIME)
        for build_dim in (star_schema.dim_bank, star_schema.dim_branch)
    )
    empty_topics_df = make_df(spark, [], schemas.REVIEW_TOPICS)
    dim_sentiment_df = star_schema.build_dim_sentiment(scores_df, RUN_TIME)
    return (
        dim_bank_df,
        dim_branch_df,
        star_schema.build_fact_reviews(
            staged_reviews_df,
            scores_df,
            empty_topics_df,
            dim_bank_df,
            dim_branch_df,
            dim_sentiment_df,
            RUN_TIME,
        ),
    )


def test_branch_without_reviews_falls_back_to_listed_rating(spark):
    dim_bank_df, dim_branch_df, _ = build_star_schema(spark, [make_listing(1)], [])
    assert dim_bank_df.select(
        "avg_branch_rating", "total_reviews", "avg_review_rating"
    ).collect() == [(4.2, 0, 0.0)]
    assert dim_branch_df.select(
        "actual_review_count", "avg_review_rating", "first_review_date"
    ).collect() == [(0, 4.2, None)]


def test_unmatched_reviews_count_in_bank_totals_but_are_excluded_from_facts(spark):
    reviews = [
        make_review(1),
        make_review(2, branch_url="unknown"),
        make_review(3, branch_url=None),
    ]
    dim_bank_df, _, facts_df = build_star_schema(
        spark, [make_listing(1), make_listing(2, branch_url=None)], reviews
    )
    assert dim_bank_df.first().total_reviews == 3
    assert [row.review_id for row in facts_df.collect()] == [1]


def test_conflicting_listings_fan_out_fact_rows(spark):
    _, _, facts_df = build_star_schema(
        spark,
        [make_listing(1), make_listing(2), make_listing(3, rating=3.9)],
        [make_review(1)],
    )
    assert sorted(facts_df.select("review_id", "branch_id", "date_id").collect()) == [
        (1, 1, 20250301),
        (1, 2, 20250301),
    ]


def test_unscored_review_has_null_sentiment_key_when_neutral_label_is_absent(spark):
    _, _, facts_df = build_star_schema(
        spark,
        [make_listing(1)],
        [make_review(1), make_review(2, review_text="Very bad", rating=1.0)],
    )
    assert sorted(
        facts_df.select("review_id", "sentiment_id", "polarity_score").collect()
    ) == [
        (1, 1, 0.7),
        (2, None, None),
    ]


def test_fact_build_shuffles_review_text_once(spark, setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        staged_reviews_df = staging.filter_valid_reviews(
            cleaning.clean_reviews(
                table(spark, "raw_reviews", [make_review(1), make_review(2)])
            )
        )
        input_schemas = (
            schemas.SENTIMENT_ANALYSIS,
            schemas.REVIEW_TOPICS,
            schemas.DIM_BANK,
            schemas.DIM_BRANCH,
        )
        input_dfs = [
            scratch.stored(make_df(spark, [{}], schema))
            for schema in (*input_schemas, schemas.DIM_SENTIMENT)
        ]
        facts_df = star_schema.build_fact_reviews(
            scratch.stored(staged_reviews_df), *input_dfs, RUN_TIME
        )
        shuffled_columns = get_shuffled_columns(
            facts_df._jdf.queryExecution().executedPlan()
        )
    assert sum("review_text" in columns for columns in shuffled_columns) == 1


@pytest.mark.parametrize(
    ("other", "mean"),
    [
        (1e15, 500000000000000.5),
        (1e300, 5e299),
        (float("inf"), float("inf")),
        (float("nan"), 1.0),
    ],
)
def test_average_rating_excludes_only_null_and_nan(spark, other, mean):
    reviews = [
        make_review(n, rating=rating) for n, rating in enumerate([1.0, other, None])
    ]
    dim_bank_df, dim_branch_df, _ = build_star_schema(spark, [make_listing(1)], reviews)
    assert (
        dim_bank_df.first().avg_review_rating
        == dim_branch_df.first().avg_review_rating
        == mean
    )


def test_unknown_labels_sort_first_in_sentiment_dimension(spark):
    label_rows = [
        {"sentiment_label": label}
        for label in ("negative", "mixed", None, "positive", "negative")
    ]
    dim_sentiment_df = star_schema.build_dim_sentiment(
        make_df(spark, label_rows, {"sentiment_label": "string"}), RUN_TIME
    )
    assert sorted(dim_sentiment_df.drop("created_at").collect()) == [
        (1, "mixed", "Unknown sentiment", None),
        (2, "positive", "Positive customer feedback", 1),
        (3, "negative", "Negative customer feedback", -1),
    ]
