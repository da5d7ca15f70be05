"""Queries for sentiment scoring, labelling and model training."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import learned_sentiment, sentiment
from branchvoice.operators.rows import is_latest_run
from branchvoice.plans import analyze
from branchvoice.queries.staging import STAGED_REVIEWS_SQL
from branchvoice.queries.views import DerivedViews
from branchvoice.sources import scratch
from branchvoice.sources.warehouse import Warehouse

TOKENS_SQL = (
    r"regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*')"
)

# Opinion word count and exact score sums for each review with non-null text.
SCORE_SUMS_SQL = f"""
WITH tokens AS (
    SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT review_id, {TOKENS_SQL} AS words FROM raw_reviews)
), context AS (
    SELECT review_id, polarity, coalesce(subjectivity, 0) AS subjectivity, lag(intensity) OVER text AS factor,
           lag(is_negator) OVER text OR (factor IS NOT NULL AND lag(is_negator, 2) OVER text) AS negated
    FROM tokens LEFT JOIN lexicon USING (word)
    WINDOW text AS (PARTITION BY review_id ORDER BY position)
), opinions AS (
    SELECT review_id,
           least(1, greatest(-1, polarity * coalesce(factor, 1.0))) * CASE WHEN negated THEN -0.5 ELSE 1.0 END AS p,
           least(1, greatest(0, subjectivity * coalesce(factor, 1.0))) AS s
    FROM context WHERE polarity IS NOT NULL
)
SELECT review_id, count(p)::INTEGER AS hits, coalesce(sum(p), 0) AS polarity_sum,
       coalesce(sum(p) * 10000000 / (hits * 1e7), 0) AS polarity_score,
       coalesce(sum(s) * 10000000 / (hits * 1e7), 0) AS subjectivity_score
FROM raw_reviews LEFT JOIN opinions USING (review_id) WHERE review_text IS NOT NULL GROUP BY review_id
"""

LABELLED_REVIEWS_SQL = f"""
SELECT *,
       CASE WHEN polarity_sum > 0.1 * hits THEN 'positive' WHEN polarity_sum < -0.1 * hits THEN 'negative'
            ELSE 'neutral' END AS text_label,
       CASE WHEN length(review_text) <= 10 THEN 'neutral' WHEN text_label <> 'neutral' THEN text_label
            WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM ({STAGED_REVIEWS_SQL}) JOIN ({SCORE_SUMS_SQL}) USING (review_id)
"""
ANALYZED_REVIEWS_SQL = (
    f"SELECT * FROM ({LABELLED_REVIEWS_SQL}) WHERE length(review_text) > 10"
)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the polarity and subjectivity of each raw review with text, accounting for intensifiers and negation.

    Both scores are averaged over the text's opinion words, counted in ``hits``. Polarity ranges from -1 to 1.
    """
    views = DerivedViews(spark, data_dir)
    scored_df = sentiment.score_text(
        views.reviews_for_text_work().dropna(subset="review_text"),
        views.read("lexicon"),
    )
    return scored_df.select("review_id", "hits", "polarity_score", "subjectivity_score")


SENTIMENT_SCORES_SQL = f"SELECT * EXCLUDE (polarity_sum) FROM ({SCORE_SUMS_SQL})"


def analyze_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment table, labelling staged reviews by text and falling back to the rating for neutral text.

    Text is neutral if its polarity is between -0.1 and 0.1. Reviews of ten characters or fewer are excluded.
    """
    views = DerivedViews(spark, data_dir)
    reviews_df = views.staged_reviews(for_text_work=True)
    scores_df = analyze.store_sentiment(
        reviews_df, views.read("lexicon"), Warehouse.in_scratch(spark)
    )
    analyze.report_labels(scores_df)
    return scores_df


ANALYZE_SENTIMENT_SQL = f"SELECT review_id, sentiment_label, polarity_score, subjectivity_score FROM ({ANALYZED_REVIEWS_SQL})"


def update_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment table after an initial load of earlier runs and an incremental load of unscored reviews.

    ``load_no`` identifies the load that inserted each row.
    """
    views = DerivedViews(spark, data_dir)
    reviews_df = views.staged_reviews(for_text_work=True)
    lexicon_df = views.read("lexicon")
    sentiment_table = analyze.sentiment_loads(
        spark, scratch.new_scratch_path(spark, "sentiment")
    )
    analyze.update_sentiment(
        reviews_df.filter(~is_latest_run(views.read("raw_reviews"))),
        lexicon_df,
        sentiment_table,
    )
    analyze.update_sentiment(reviews_df, lexicon_df, sentiment_table)
    return sentiment_table.read()


UPDATE_SENTIMENT_SQL = f"""
SELECT review_id, sentiment_label, polarity_score, subjectivity_score,
       CASE WHEN run_id = (SELECT max(run_id) FROM raw_reviews) THEN 2 ELSE 1 END AS load_no
FROM ({ANALYZED_REVIEWS_SQL})
"""


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ratings against text-only sentiment to show where the lexicon misclassifies reviews.

    Returns one row per rating and ``text_label``. ``share`` is the row's fraction of all reviews with that rating.
    """
    return sentiment.rating_agreement(DerivedViews(spark, data_dir).analyzed_reviews())


RATING_SENTIMENT_AGREEMENT_SQL = f"""
SELECT rating, text_label, count(*) AS reviews, count(*) FILTER (hits = 0) AS without_hits,
       count(*) FILTER (sentiment_label <> text_label) AS overridden,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM ({ANALYZED_REVIEWS_SQL}) GROUP BY rating, text_label
"""


def learn_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polarities from ratings for frequent words missing from the lexicon, such as French words.

    A word must appear in at least ten rated reviews. The results are candidates for adding to the lexicon.
    """
    views = DerivedViews(spark, data_dir)
    known_words_df = (
        views.read("lexicon")
        .select("word")
        .unionByName(views.read("stop_words").select("word"))
    )
    return learned_sentiment.learn_word_polarities(
        views.reviews_for_text_work(), known_words_df
    )


LEARN_WORD_POLARITY_SQL = f"""
WITH rated AS (SELECT * FROM raw_reviews WHERE review_text IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT word, count(*) AS reviews, avg(rating) AS mean_rating,
       least(1, greatest(-1, (mean_rating - (SELECT avg(rating) FROM rated)) / 2)) AS polarity
FROM (SELECT DISTINCT review_id, rating, unnest({TOKENS_SQL}) AS word FROM rated)
WHERE word NOT IN (SELECT word FROM lexicon UNION SELECT word FROM stop_words)
GROUP BY word HAVING count(*) >= 10
"""


def classify_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest run's reviews by text alone, using a naive Bayes model trained on earlier runs' ratings.

    The model needs no lexicon, so it also works for French and Arabic reviews.
    """
    views = DerivedViews(spark, data_dir)
    is_new = is_latest_run(views.read("raw_reviews"))
    reviews_df = views.reviews_for_text_work().filter(sentiment.is_scorable())
    weights = learned_sentiment.train_naive_bayes(reviews_df.filter(~is_new))
    return learned_sentiment.classify(reviews_df.filter(is_new), weights)
