"""Mapping of review tokens through a lookup table."""

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from branchvoice.functions.text import tokenize
from branchvoice.functions.values import nested_literal
from branchvoice.operators.partitioning import join_lookup

MAX_INLINE_WORDS_KEY = "spark.branchvoice.maxInlineWords"
DEFAULT_MAX_INLINE_WORDS = 20_000


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Add ``review_tokens`` if it is missing, so that chained steps tokenize each text only once."""
    if "review_tokens" in reviews.columns:
        return reviews
    return reviews.withColumn("review_tokens", tokenize(F.col("review_text")))


def map_words(
    reviews: DataFrame,
    words: Column,
    lookup: DataFrame,
    output_column: str,
    map_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the array ``output_column`` with ``map_fn(word, entry)`` for each element of ``words``, preserving order.

    ``lookup`` has one row per ``word`` with its ``entry``; unmatched words get a null entry. A table of up to
    ``spark.branchvoice.maxInlineWords`` rows is inlined in the query plan as a literal, which avoids shuffling the
    reviews. A larger table is joined to the exploded words, which are then regrouped by ``review_id``.
    """
    max_inline_words = int(
        reviews.sparkSession.conf.get(
            MAX_INLINE_WORDS_KEY, str(DEFAULT_MAX_INLINE_WORDS)
        )
    )
    lookup = lookup.select("word", "entry")
    entries = lookup.limit(max_inline_words + 1).collect()
    if len(entries) > max_inline_words:
        return _map_by_join(reviews, words, lookup, output_column, map_fn)
    get_entry = _build_inline_lookup(
        entries, lookup.schema["entry"].dataType.simpleString()
    )
    return reviews.withColumn(
        output_column, F.transform(words, lambda word: map_fn(word, get_entry(word)))
    )


def _build_inline_lookup(
    entries: list[Row], entry_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function over CRC32 hash buckets of about one word each, since Spark scans maps linearly."""
    buckets = [{} for _ in range(len(entries) + 1)]
    for row in entries:
        buckets[zlib.crc32(row.word.encode()) % len(buckets)][row.word] = row.asDict(
            recursive=True
        )["entry"]
    bucket_maps = nested_literal(buckets, f"array<map<string,{entry_type}>>")
    return lambda word: bucket_maps[
        (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
    ][word]


def _map_by_join(
    reviews: DataFrame,
    words: Column,
    lookup: DataFrame,
    output_column: str,
    map_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    exploded = reviews.select(
        "review_id", F.posexplode(words).alias("position", "word")
    )
    joined = join_lookup(exploded, lookup, ["word"], "left", row_id=["review_id"])
    indexed_value = F.struct(
        "position", map_fn(F.col("word"), F.col("entry")).alias("value")
    )
    per_review = joined.groupBy("review_id").agg(
        F.sort_array(F.collect_list(indexed_value))["value"].alias(output_column)
    )
    return reviews.join(per_review, "review_id", "left").withColumn(
        output_column, F.coalesce(output_column, F.array())
    )
