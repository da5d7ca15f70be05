"""Lexicon-based sentiment analysis: the mean polarity and subjectivity of a text's opinion words.

Follows De Smedt and Daelemans, "Pattern for Python" (JMLR 2012), with the lexicon supplied as an input table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.values import evaluate_once, case_when
from branchvoice.operators.word_lookup import map_words, with_tokens

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"

MAX_UNSCORED_TEXT_LENGTH = 10
POLARITY_THRESHOLD = 0.1
MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2
NEGATION_FACTOR = -0.5

# Scores are summed as scaled integers so that rounding errors cannot push a text across the threshold. Lexicon
# values have three decimal places; multiplying by an intensity adds three more, and negation adds one.
SCORE_SCALE = 1000
INTENSITY_SCALE = 10
MAX_SCALED_SCORE = SCORE_SCALE * SCORE_SCALE


def score_text(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``hits``, ``polarity_score`` and ``subjectivity_score``. Both scores are 0 if there are no opinion words.

    An intensifier scales the next word. A negator before the word, or before its intensifier, inverts and halves
    the polarity.
    """
    numeric_columns = ("polarity", "subjectivity", "intensity")
    scaled_columns = [
        (F.col(name) * SCORE_SCALE).cast("bigint").alias(name)
        for name in numeric_columns
    ]
    lookup = lexicon.select(
        "word", F.struct(*scaled_columns, "is_negator").alias("entry")
    )
    with_entries = map_words(
        with_tokens(reviews),
        F.col("review_tokens"),
        lookup,
        "_entries",
        lambda _, entry: entry,
    )
    scored = with_entries.withColumn(
        "_score", _mean_scores(evaluate_once(F.col("_entries"), _score_lexicon_hits))
    )
    return scored.select("*", "_score.*").drop("_entries", "_score")


def _score_lexicon_hits(entries: Column) -> Column:
    def score_hit(position: Column) -> Column:
        entry, previous, second_previous = (
            F.get(entries, position - lag) for lag in range(3)
        )
        intensity = F.coalesce(previous["intensity"], F.lit(SCORE_SCALE))
        is_negated = previous["is_negator"] | (
            previous["intensity"].isNotNull() & second_previous["is_negator"]
        )
        multiplier = F.when(
            is_negated, round(NEGATION_FACTOR * INTENSITY_SCALE)
        ).otherwise(INTENSITY_SCALE)
        polarity = _clamp(entry["polarity"] * intensity, -MAX_SCALED_SCORE) * multiplier
        subjectivity = (
            _clamp(F.zeroifnull(entry["subjectivity"]) * intensity, 0) * INTENSITY_SCALE
        )
        return F.struct(polarity.alias("polarity"), subjectivity.alias("subjectivity"))

    positions = F.sequence(F.lit(0), F.size(entries))
    return F.transform(
        F.filter(positions, lambda i: F.get(entries, i)["polarity"].isNotNull()),
        score_hit,
    )


def _clamp(score: Column, lower_bound: int) -> Column:
    return F.greatest(F.lit(lower_bound), F.least(F.lit(MAX_SCALED_SCORE), score))


def _mean_scores(hit_scores: Column) -> Column:
    def aggregate_hits(hits: Column) -> Column:
        def mean(name: str) -> Column:
            total = F.aggregate(
                hits, F.lit(0).cast("bigint"), lambda acc, hit: acc + hit[name]
            )
            return (
                total
                / (
                    F.greatest(F.size(hits), F.lit(1))
                    * float(MAX_SCALED_SCORE * INTENSITY_SCALE)
                )
            ).alias(f"{name}_score")

        return F.struct(
            F.size(hits).alias("hits"), mean("polarity"), mean("subjectivity")
        )

    return evaluate_once(hit_scores, aggregate_hits)


def label_from_polarity(polarity: Column) -> Column:
    """Return the sentiment label based on text polarity alone."""
    return case_when(
        [
            (polarity > POLARITY_THRESHOLD, POSITIVE),
            (polarity < -POLARITY_THRESHOLD, NEGATIVE),
        ],
        NEUTRAL,
    )


def resolve_neutral_by_rating(label: Column, rating: Column) -> Column:
    """Override a neutral ``label`` when the star rating is clearly positive or negative."""
    stars = nan_to_null(rating)
    rating_label = case_when(
        [
            (stars >= MIN_POSITIVE_RATING, POSITIVE),
            (stars <= MAX_NEGATIVE_RATING, NEGATIVE),
        ],
        NEUTRAL,
    )
    return F.when(label == NEUTRAL, rating_label).otherwise(label)


def is_scorable() -> Column:
    return F.length("review_text") > MAX_UNSCORED_TEXT_LENGTH


def analyze(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the reviews that are long enough to score, with their scores and ``sentiment_label``."""
    return with_sentiment_label(reviews.filter(is_scorable()), lexicon)


def with_sentiment_label(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add scores and a ``sentiment_label`` to all ``reviews``. Texts too short to score are labelled neutral."""
    label = resolve_neutral_by_rating(
        label_from_polarity(F.col("polarity_score")), F.col("rating")
    )
    return score_text(reviews, lexicon).withColumn(
        "sentiment_label", F.when(is_scorable(), label).otherwise(NEUTRAL)
    )


def join_sentiment(reviews: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join ``reviews`` to their stored sentiment. Unscored reviews get a neutral label and null scores."""
    return reviews.join(sentiment, "review_id", "left").fillna(
        {"sentiment_label": NEUTRAL}
    )


def count_label(label: str) -> Column:
    """Return an aggregate expression that counts the rows with the given sentiment ``label``."""
    return F.count_if(F.col("sentiment_label") == label)


def rating_agreement(analyzed: DataFrame) -> DataFrame:
    """Cross-tabulate ratings and text-only labels, counting reviews with no lexicon hits and rating overrides."""
    labelled = analyzed.withColumn(
        "text_label", label_from_polarity(F.col("polarity_score"))
    )
    counts = labelled.groupBy("rating", "text_label").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("hits") == 0).alias("without_hits"),
        F.count_if(F.col("sentiment_label") != F.col("text_label")).alias("overridden"),
    )
    return counts.withColumn(
        "share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("rating"))
    )
