"""Queries for term statistics and topic modelling on review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.operators import (
    sentiment,
    terms,
    topic_selection,
    topic_tracking,
    topics,
)
from branchvoice.operators.rows import is_latest_run, filter_without_pushdown
from branchvoice.plans import analyze
from branchvoice.queries.sentiment import ANALYZED_REVIEWS_SQL, TOKENS_SQL
from branchvoice.queries.staging import STAGED_REVIEWS_SQL
from branchvoice.queries.views import RUN_TIME, DerivedViews
from branchvoice.sources import scratch
from branchvoice.sources.warehouse import Warehouse


def preprocess_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess review text for topic modelling: tokenize, remove short words and stop words, and lemmatize.

    Returns one row per staged review longer than twenty characters.
    """
    return (
        DerivedViews(spark, data_dir)
        .corpus()
        .select("review_id", "processed_text", "token_count")
    )


PREPROCESS_REVIEW_TEXT_SQL = f"""
WITH texts AS (
    SELECT review_id, {TOKENS_SQL} AS words FROM ({STAGED_REVIEWS_SQL}) WHERE length(review_text) > 20
), kept AS (
    SELECT review_id, position, coalesce(lemma, word) AS word
    FROM (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts) t
    LEFT JOIN lemmas ON form = t.word
    WHERE length(t.word) > 3 AND t.word NOT IN (SELECT word FROM stop_words)
)
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY position), '') AS processed_text,
       count(word)::INTEGER AS token_count
FROM texts LEFT JOIN kept USING (review_id) GROUP BY review_id
"""

TERM_OCCURRENCES_SQL = rf"""
SELECT review_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
FROM (
    SELECT review_id, [w FOR w IN regexp_extract_all(processed_text, '[\p{{L}}\p{{N}}]+') IF length(w) > 1] AS words
    FROM ({PREPROCESS_REVIEW_TEXT_SQL})
)
"""


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic model's vocabulary: the 100 most frequent unigrams and bigrams.

    Unigrams and bigrams are ranked together. ``term_index`` numbers the selected terms in code point order.
    """
    return terms.build_vocabulary_table(DerivedViews(spark, data_dir).corpus())


TOPIC_VOCABULARY_SQL = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, occurrences, reviews
FROM (
    SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM ({TERM_OCCURRENCES_SQL})
    GROUP BY term ORDER BY occurrences DESC, term LIMIT 100
)
"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vocabulary terms per review, producing the sparse document-term matrix used to train the topic model."""
    corpus_df = scratch.stored(
        DerivedViews(spark, data_dir).corpus().select("review_id", "processed_text")
    )
    return terms.count_terms(corpus_df, terms.select_vocabulary(corpus_df))


REVIEW_TERM_COUNTS_SQL = f"""
SELECT review_id, term_index, term, count(*)::INTEGER AS occurrences
FROM ({TERM_OCCURRENCES_SQL}) JOIN ({TOPIC_VOCABULARY_SQL}) USING (term) GROUP BY ALL
"""


def extract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fifteen topics on all reviews and return each topic's ten highest-weighted terms.

    Training is seeded, but topic IDs are only meaningful within a single fitted model.
    """
    warehouse = Warehouse.in_scratch(spark)
    analyze.extract_topics(DerivedViews(spark, data_dir).corpus(), warehouse, RUN_TIME)
    return warehouse.read("topics").select(
        "sentiment_filter", *schemas.TOPIC_DESCRIPTION
    )


def assign_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's most probable topic, with its probability and top words.

    A review with no vocabulary terms has a uniform topic distribution and is assigned topic 0.
    """
    warehouse = Warehouse.in_scratch(spark)
    model = analyze.assign_topics(DerivedViews(spark, data_dir).corpus(), warehouse)
    return warehouse.read("review_topics").withColumn(
        "top_words", model.top_words(F.col("primary_topic"))
    )


def topics_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly topic job, which fits separate models for positive, negative and all reviews.

    The subsets, named in ``sentiment_filter``, have 10, 10 and 15 topics respectively, each with its own vocabulary.
    """
    views = DerivedViews(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    analyze.weekly_topics(views.corpus(views.analyzed_reviews()), warehouse, RUN_TIME)
    return warehouse.read("topics").select(
        "sentiment_filter", *schemas.TOPIC_DESCRIPTION
    )


def topic_mix_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's topic distribution and negative reviews per topic, using one model for all banks.

    Every bank has a row for every topic so that charts align.
    """
    views = DerivedViews(spark, data_dir)
    labelled_df = views.corpus(views.analyzed_reviews())
    corpus_df = scratch.stored(
        labelled_df.select(
            "review_id", "bank_name", "sentiment_label", "processed_text"
        )
    )
    model = topics.fit(corpus_df)
    return topics.mix_by_bank(model.assign(corpus_df), model)


def apply_saved_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to all reviews using a saved model trained on earlier runs, so that topic IDs stay stable.

    ``is_new`` flags the latest run. A drop in its ``known_terms`` indicates vocabulary drift, meaning the model
    should be retrained.
    """
    views = DerivedViews(spark, data_dir)
    model_path = scratch.new_scratch_path(spark, "model")
    is_new = is_latest_run(views.read("raw_reviews")).alias("is_new")
    corpus_df = scratch.stored(
        views.corpus().select("review_id", is_new, "processed_text")
    )
    topics.fit(corpus_df.filter(~F.col("is_new"))).save(spark, model_path)
    return (
        topics.TopicModel.load(spark, model_path)
        .assign(corpus_df)
        .drop("processed_text")
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate several topic counts on held-out reviews and flag the recommended one.

    Returns one row per topic count. A lower ``perplexity`` means the model predicts unseen reviews better.
    """
    with scratch.cached(preprocess_review_text(spark, data_dir)) as corpus_df:
        return topic_selection.compare_topic_counts(corpus_df)


def track_topics_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each weekly run's topics to those of earlier runs, flagging new, merged and vanished topics.

    Topics are read from the ``topics`` table after backfilling any missing runs.
    See :func:`branchvoice.operators.topic_tracking.track_topics` for the ``status`` values.
    """
    warehouse = Warehouse.in_scratch(spark)
    topic_counts = {analyze.ALL_REVIEWS: topics.TOPIC_COUNT}
    analyze.backfill_topics(
        DerivedViews(spark, data_dir).corpus(), topic_counts, warehouse, RUN_TIME
    )
    return topic_tracking.track_topics(warehouse.read_or_empty("topics"))


def complaint_terms_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented terms in each bank's negative reviews, relative to all banks.

    Terms are ranked by ``complaints`` minus the count ``expected`` from the bank's share of all negative reviews.
    """
    views = DerivedViews(spark, data_dir)
    negative_df = filter_without_pushdown(
        views.analyzed_reviews(), F.col("sentiment_label") == sentiment.NEGATIVE
    )
    return terms.find_distinctive_terms(views.corpus(negative_df)).withColumnRenamed(
        "reviews", "complaints"
    )


COMPLAINT_TERMS_BY_BANK_SQL = f"""
WITH complaint AS (
    SELECT review_id, bank_name, count(*) OVER (PARTITION BY bank_name) AS of_bank, count(*) OVER () AS of_all
    FROM ({ANALYZED_REVIEWS_SQL}) WHERE sentiment_label = 'negative' AND length(review_text) > 20
), counted AS (
    SELECT bank_name, term, of_all, count(DISTINCT review_id) AS complaints,
           of_bank * sum(complaints) OVER (PARTITION BY term) AS scaled
    FROM complaint JOIN ({TERM_OCCURRENCES_SQL}) USING (review_id) GROUP BY bank_name, term, of_bank, of_all
)
SELECT bank_name,
       (row_number() OVER (PARTITION BY bank_name ORDER BY complaints * of_all - scaled DESC, term))::INTEGER AS place,
       term, complaints, scaled / of_all AS expected
FROM counted WHERE complaints >= 5 AND complaints * of_all > scaled QUALIFY place <= 10
"""
