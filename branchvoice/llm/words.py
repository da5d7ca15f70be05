"""Spark expressions for words and word shingles. Null text is treated as empty."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchvoice.functions.values import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def shingle_hashes(text: Column | str, shingle_words: int) -> Column:
    """Return the XXH64 hash of each shingle of ``shingle_words`` words, ASCII-lowercased and joined by spaces.

    Duplicates are kept. A text with fewer words, or none, produces a single shingle of all its words.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(words, start + i) for i in range(shingle_words))
                )
            ),
        )

    lowercased = F.translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)
    return evaluate_once(
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), hash_shingles
    )
