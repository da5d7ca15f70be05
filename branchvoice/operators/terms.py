"""Text preprocessing and term extraction (unigrams and bigrams) for topic modelling and complaint analysis."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.functions import text
from branchvoice.functions.values import evaluate_once, nested_literal
from branchvoice.operators import term_batches
from branchvoice.operators.partitioning import join_lookup
from branchvoice.operators.rows import top_n_per_key
from branchvoice.operators.word_lookup import map_words, with_tokens
from branchvoice.sources import scratch

cloudpickle.register_pickle_by_value(term_batches)

MAX_SKIPPED_TEXT_LENGTH = 20
MAX_SKIPPED_TOKEN_LENGTH = 3
VOCABULARY_SIZE = 100


def has_enough_text() -> Column:
    return F.length("review_text") > MAX_SKIPPED_TEXT_LENGTH


def build_corpus(
    reviews: DataFrame, lemmas: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the reviews that are long enough for topic modelling, with their processed text."""
    return with_processed_text(reviews.filter(has_enough_text()), lemmas, stop_words)


def with_processed_text(
    reviews: DataFrame, lemmas: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Add ``processed_text`` and its ``token_count`` by dropping short tokens and stop words and lemmatizing the rest."""
    # Merge stop words and lemmas into one replacement table so that each token is looked up only once.
    stop_word_entries = stop_words.select(
        "word", F.array().cast("array<string>").alias("entry")
    )
    lemma_entries = lemmas.select(
        F.col("form").alias("word"), F.array("lemma").alias("entry")
    )
    replacements = (
        stop_word_entries.unionByName(lemma_entries)
        .groupBy("word")
        .agg(F.min("entry").alias("entry"))
    )

    def replace_token(token: Column, replacement: Column) -> Column:
        return F.coalesce(replacement, F.array(token))

    tokens = F.filter(
        "review_tokens", lambda token: F.length(token) > MAX_SKIPPED_TOKEN_LENGTH
    )
    mapped = map_words(
        with_tokens(reviews), tokens, replacements, "_tokens", replace_token
    )
    output_columns = {
        "processed_text": F.array_join("_tokens", " "),
        "token_count": F.size("_tokens"),
    }
    return (
        mapped.withColumn("_tokens", F.flatten("_tokens"))
        .withColumns(output_columns)
        .drop("_tokens")
    )


def all_terms() -> Column:
    return text.terms(F.col("processed_text"))


def in_vocabulary_terms(vocabulary: Sequence[str]) -> Column:
    """Return a review's terms that are in ``vocabulary``, including duplicates."""
    return F.filter(all_terms(), lambda term: term.isin(*vocabulary))


def term_indices(vocabulary: Sequence[str]) -> Column:
    """Return :func:`in_vocabulary_terms` as sorted indices into ``vocabulary``."""

    @F.arrow_udf("array<int>")
    def encode_terms(texts: pa.Array) -> pa.Array:
        return term_batches.encode_term_indices(texts, vocabulary)

    return encode_terms("processed_text")


def select_vocabulary(corpus: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """Return the ``size`` most frequent terms, sorted by code point."""
    batch_counts = corpus.select("processed_text").mapInArrow(
        term_batches.count_terms, "term string, occurrences bigint"
    )
    counts = batch_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))
    return sorted(row.term for row in _top_terms(counts, size).collect())


def build_vocabulary_table(corpus: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the terms of :func:`select_vocabulary` with their index, occurrence count and document frequency."""
    # Concatenate each review's distinct terms with its full term list, so one aggregation produces both counts.
    term_arrays = corpus.select(all_terms().alias("terms")).withColumn(
        "held", F.array_distinct("terms")
    )
    exploded_terms = F.posexplode(F.concat("held", "terms")).alias("at", "term")
    term_rows = term_arrays.select(F.size("held").alias("held_count"), exploded_terms)
    is_distinct = F.col("at") < F.col("held_count")
    counts = term_rows.groupBy("term").agg(
        F.count_if(~is_distinct).alias("occurrences"),
        F.count_if(is_distinct).alias("reviews"),
    )
    term_index = (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index")
    return _top_terms(counts, size).select("term", term_index, "occurrences", "reviews")


def _top_terms(counts: DataFrame, size: int) -> DataFrame:
    return counts.orderBy(F.desc("occurrences"), "term").limit(size)


def count_terms(corpus: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the sparse document-term matrix, one row per nonzero entry. Counting requires no shuffle."""
    vocabulary_array = nested_literal(list(vocabulary), "array<string>")

    def build_entries(review_terms: Column) -> Column:
        def build_entry(term: Column) -> Column:
            index = (F.array_position(vocabulary_array, term) - 1).cast("int")
            count = F.size(review_terms) - F.size(F.array_remove(review_terms, term))
            return F.struct(
                index.alias("term_index"),
                term.alias("term"),
                count.alias("occurrences"),
            )

        return F.transform(F.array_distinct(review_terms), build_entry)

    return corpus.select(
        "review_id",
        F.inline(evaluate_once(in_vocabulary_terms(vocabulary), build_entries)),
    )


def find_distinctive_terms(
    corpus: DataFrame, top_n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return each bank's terms whose ``reviews`` count most exceeds the count ``expected`` from the overall rate."""
    # Append an empty sentinel term to every review to count each bank's reviews in the same pass.
    review_terms = corpus.select(
        "bank_name",
        F.explode(F.array_append(F.array_distinct(all_terms()), "")).alias("term"),
    )
    counts = scratch.stored(
        review_terms.groupBy("bank_name", "term").agg(F.count("*").alias("reviews"))
    )
    bank_sizes = counts.filter(F.col("term") == "").select(
        "bank_name", F.col("reviews").alias("bank_size")
    )
    corpus_size = bank_sizes.agg(F.sum("bank_size")).first()[0] or 1

    with_totals = counts.withColumn(
        "everywhere", F.sum("reviews").over(Window.partitionBy("term"))
    )
    is_frequent = (F.col("term") != "") & (F.col("reviews") >= min_reviews)
    with_bank_sizes = join_lookup(
        with_totals.filter(is_frequent),
        bank_sizes,
        ["bank_name"],
        "inner",
        ["term"],
        keys_from=counts.filter(is_frequent),
    )
    # Scaling by the corpus size keeps the excess an integer, so ties are exact.
    scaled_expected = F.col("bank_size").cast("decimal(18,0)") * F.col(
        "everywhere"
    ).cast("decimal(18,0)")
    excess = F.col("reviews").cast("decimal(18,0)") * corpus_size - scaled_expected
    ranked = top_n_per_key(
        with_bank_sizes.filter(excess > 0),
        ["bank_name"],
        [excess.desc(), "term"],
        top_n,
    )
    expected = (scaled_expected.cast("double") / corpus_size).alias("expected")
    return ranked.select("bank_name", "place", "term", "reviews", expected)
