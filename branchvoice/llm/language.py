"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a text or a language. A text is assigned the language whose
profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.llm.arrays import columns

UNDETERMINED = "und"
WORD_BOUNDARY = ord(" ")
# N-grams are encoded as integers in this base, which exceeds every code point. Above n = 3 they overflow into a hash.
NGRAM_ENCODING_BASE = 0x110005
CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in the profile of ``languages[l]``, or -1. ``grams`` is sorted."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int
    longest_gram: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns of ``docs``. Only ``text`` is read.

        The score ranges from 0 (no shared n-grams) to 1 (all ranks match). Texts that are null or contain no letters
        get ``und`` and 0, as do all texts if no language was trained. Ties go to the first language in code point
        order. Row count and order are preserved.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [self.guess(text.as_py() or "") for text in texts]
            return pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

        prediction = F.arrow_udf(predict_batch, "language string, score double")("text")
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def guess(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams([text], self.longest_gram)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.profile_size]]
        indices = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indices]
        is_ranked = (self.grams[indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            is_ranked,
            np.abs(ranks - np.arange(len(profile))[:, None]),
            self.profile_size,
        ).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - float(distances[best]) / (
            len(profile) * self.profile_size
        )


def train_profiles(
    docs: DataFrame, profile_size: int = 400, longest_gram: int = 3
) -> LanguageProfiles:
    """Count the n-grams of all ``docs`` with a non-null lang and text, and rank them within each language.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Duplicate rows all count.
    Ties are broken by the n-gram's encoded value. Only the top ``profile_size`` n-grams per language are collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = count_ngrams(
                    (text.as_py() for text in texts), longest_gram
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(ngrams)), ngrams, counts],
                    ["lang", "gram", "count"],
                )

    labelled_docs = docs.select(F.col("lang").cast("string"), "text").dropna()
    counts = labelled_docs.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = (
        totals.withColumn("place", rank)
        .filter(F.col("place") <= profile_size)
        .toArrow()
    )

    language, ngram, rank = columns(top_ngrams, "lang", "gram", "place")
    (languages, column), (ngrams, row) = np.unique(
        language, return_inverse=True
    ), np.unique(ngram, return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[row, column] = rank - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, profile_size, longest_gram)


def count_ngrams(texts: Iterable[str], max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of the lowercased, space-padded words in ``texts``, and their counts."""
    joined = " ".join(["", *(text.lower() for text in texts), ""])
    chunk_counts = [
        np.unique(
            _extract_ngrams(joined[start : start + CHARS_PER_CHUNK + max_n - 1], max_n),
            return_counts=True,
        )
        for start in range(0, len(joined), CHARS_PER_CHUNK)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(chunk: str, max_n: int) -> np.ndarray:
    """Return the encoded n-grams that start in the first ``CHARS_PER_CHUNK`` characters."""
    chars = np.frombuffer(chunk.encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(chars)
    code_points = np.where(is_letter, chars.view("<u4"), WORD_BOUNDARY).astype(np.int64)
    encoded = code_points
    inside_word = is_letter
    ngrams = []
    for length in range(1, max_n + 1):
        ngrams.append(encoded[:CHARS_PER_CHUNK][inside_word[:CHARS_PER_CHUNK]])
        encoded = encoded[:-1] * NGRAM_ENCODING_BASE + code_points[length:]
        inside_word = (
            is_letter[:-1] | is_letter[1:]
            if length == 1
            else inside_word[:-1] & is_letter[length - 1 : -1]
        )
    return np.concatenate(ngrams)
