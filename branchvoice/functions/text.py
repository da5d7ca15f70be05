"""Column expressions for review text. Lengths are in code points, and no Unicode normalisation is applied.

The patterns use possessive quantifiers, so they run in linear time and cannot overflow the stack on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchvoice.functions.values import evaluate_once

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
ASCII_LETTERS = "a-zA-Z"
ANY_LETTERS = r"\p{L}"

TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"
WORD_PATTERN = r"[\p{L}\p{N}]{2,}+"

MIN_LETTERS = 3
# The site sometimes truncates long reviews, so only a prefix of this length is used to identify a review.
TEXT_PREFIX_LENGTH = 50


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def is_non_empty(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def has_letters(text: Column, letters: str = ASCII_LETTERS) -> Column:
    """Return whether ``text`` contains at least three characters of the regex class ``letters``. False for null."""
    return text.isNotNull() & text.rlike(
        rf"\A(?:[^{letters}]*+[{letters}]){{{MIN_LETTERS}}}"
    )


def extract_text_prefix(text: Column) -> Column:
    """Return the text prefix used to identify a review, or an empty string for null."""
    return F.coalesce(F.substring(text, 1, TEXT_PREFIX_LENGTH), F.lit(""))


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens, preserving single apostrophes and hyphens within a token."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def append_bigrams(words: Column) -> Column:
    """Return the array ``words`` followed by its space-separated bigrams."""

    def concat_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.concat(
            tokens,
            F.transform(
                next_tokens, lambda token, i: F.concat(tokens[i], F.lit(" "), token)
            ),
        )

    return evaluate_once(words, concat_bigrams)


def terms(processed_text: Column) -> Column:
    """Extract terms for topic modelling: words of at least two characters and their bigrams."""
    return append_bigrams(F.regexp_extract_all(processed_text, F.lit(WORD_PATTERN), 0))
