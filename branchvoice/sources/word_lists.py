"""Lexicon, lemma and stop word tables for text analysis, with a small built-in default set."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.functions.values import create_local_df

# Common sentiment words in service reviews, keyed by (polarity, subjectivity).
DEFAULT_SENTIMENT_WORDS = {
    (0.9, 0.9): "amazing best excellent fantastic outstanding perfect wonderful",
    (
        0.6,
        0.7,
    ): "friendly good great happy helpful kind nice pleasant satisfied welcoming",
    (
        0.4,
        0.4,
    ): "clean competent easy efficient fast polite professional quick reliable",
    (
        -0.4,
        0.4,
    ): "broken crowded dirty expensive late slow unavailable unreachable unreliable",
    (
        -0.6,
        0.7,
    ): "bad disappointed disappointing incompetent poor rude unhelpful unprofessional useless",
    (-0.9, 0.9): "awful catastrophic disgusting horrible shameful terrible worst",
}
DEFAULT_INTENSIFIERS = {"extremely": 1.6, "very": 1.3, "really": 1.2, "somewhat": 0.7}
DEFAULT_NEGATORS = "no not never isn't wasn't aren't weren't don't doesn't didn't"
# Banking nouns with a regular "-s" plural.
DEFAULT_NOUNS = "account advisor bank card charge client customer employee fee hour loan manager queue service transfer"
STOP_WORD_LANGUAGES = ("english", "french")


@dataclass(frozen=True)
class WordLists:
    lexicon: DataFrame
    lemmas: DataFrame
    stop_words: DataFrame

    @classmethod
    def starter(cls, spark: SparkSession) -> "WordLists":
        """Build the default word lists: a few dozen sentiment words and lemmas, plus Spark's built-in stop words."""
        sentiment_words = [
            {"word": word, "polarity": polarity, "subjectivity": subjectivity}
            for (polarity, subjectivity), words in DEFAULT_SENTIMENT_WORDS.items()
            for word in words.split()
        ]
        intensifiers = [
            {"word": word, "intensity": factor}
            for word, factor in DEFAULT_INTENSIFIERS.items()
        ]
        negators = [
            {"word": word, "is_negator": True} for word in DEFAULT_NEGATORS.split()
        ]
        lexicon = [
            {"is_negator": False, **entry}
            for entry in sentiment_words + intensifiers + negators
        ]
        lemmas = [{"form": f"{noun}s", "lemma": noun} for noun in DEFAULT_NOUNS.split()]
        stop_words = [
            {"word": word, "lang": language}
            for language in STOP_WORD_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(language)
        ]
        return cls(
            create_local_df(spark, lexicon, schemas.LEXICON),
            create_local_df(spark, lemmas, schemas.LEMMAS),
            create_local_df(spark, stop_words, schemas.STOP_WORDS),
        )
