"""Sentiment models trained on star ratings, for languages that the lexicon doesn't cover."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.numbers import is_star_rating
from branchvoice.functions.text import tokenize, append_bigrams
from branchvoice.operators.partitioning import join_lookup
from branchvoice.operators.sentiment import NEGATIVE, POSITIVE
from branchvoice.sources import scratch

POSITIVE_RATINGS = (4, 5)
NEGATIVE_RATINGS = (1, 2)

# Added to every review; its weight is the prior log odds. Tokens are never empty, so it cannot collide with one.
BIAS_FEATURE = ""
# Weights are fixed-point integers (millionths), so sums are order-independent and identical texts score the same.
WEIGHT_SCALE = 1_000_000


def learn_word_polarities(
    reviews: DataFrame, known_words: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Estimate a polarity for each frequent word not in ``known_words``.

    The polarity is half the difference between the word's mean rating and the overall mean, clamped to [-1, 1].
    """
    rated = reviews.filter(
        F.col("review_text").isNotNull() & is_star_rating(F.col("rating"))
    )
    words = rated.select(
        "rating",
        F.explode(F.array_distinct(tokenize(F.col("review_text")))).alias("word"),
    )
    word_stats = words.groupBy("word").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    new_words = word_stats.filter(F.col("reviews") >= min_reviews).join(
        known_words, "word", "left_anti"
    )
    raw_polarity = (F.col("mean_rating") - rated.agg(F.avg("rating")).scalar()) / 2
    return new_words.withColumn(
        "polarity", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_polarity))
    )


def train_naive_bayes(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Train naive Bayes on positively and negatively rated ``reviews``, returning a log-odds weight per ``feature``.

    Features are binarized unigrams and bigrams (Wang and Manning, "Baselines and Bigrams", ACL 2012).
    The model is a DataFrame, so the vocabulary size is unbounded. It is empty unless both classes are present.
    """
    is_positive = F.col("rating").isin(*POSITIVE_RATINGS).alias("good")
    features = reviews.filter(
        F.col("rating").isin(*POSITIVE_RATINGS, *NEGATIVE_RATINGS)
    ).select(is_positive, _explode_features())
    counts = features.groupBy("feature").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    is_bias = F.col("feature") == BIAS_FEATURE
    counts = scratch.stored(
        counts.filter(is_bias | (F.col("good") + F.col("bad") >= min_reviews))
    )

    positive_total, negative_total, has_both_classes = counts.agg(
        F.sum(F.col("good") + 1),
        F.sum(F.col("bad") + 1),
        F.bool_or(F.least("good", "bad") > 0),
    ).first()
    if not has_both_classes:
        return counts.select("feature", F.lit(0).cast("bigint").alias("weight")).limit(
            0
        )
    log_likelihood_ratio = F.log((F.col("good") + 1) / (F.col("bad") + 1)) - math.log(
        positive_total / negative_total
    )
    weight = F.when(is_bias, F.log(F.try_divide("good", "bad"))).otherwise(
        log_likelihood_ratio
    )
    return counts.select(
        "feature", F.rint(weight * WEIGHT_SCALE).cast("bigint").alias("weight")
    )


def classify(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each review's positive-class probability and label from its text alone."""
    weighted = join_lookup(
        reviews.select("review_id", _explode_features()),
        weights,
        ["feature"],
        "left",
        ["review_id"],
    )
    log_odds = F.zeroifnull(F.sum("weight")) / WEIGHT_SCALE
    scored = weighted.groupBy("review_id").agg(
        (1 / (1 + F.exp(-log_odds))).alias("p_positive")
    )
    return scored.withColumn(
        "predicted_label",
        F.when(F.col("p_positive") > 0.5, POSITIVE).otherwise(NEGATIVE),
    )


def _explode_features() -> Column:
    ngrams = F.array_distinct(
        append_bigrams(tokenize(F.coalesce("review_text", F.lit(""))))
    )
    return F.explode(F.array_append(ngrams, BIAS_FEATURE)).alias("feature")
