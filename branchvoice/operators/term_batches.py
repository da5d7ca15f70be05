"""Vectorized unigram and bigram extraction from Arrow batches of processed text, run on the executors.

The terms match those of :func:`branchvoice.functions.text.terms`. Occurrences are dictionary-encoded, so only a batch's
distinct terms are handled as strings. This module imports nothing from the package so that it can be pickled by value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
SHORTEST_WORD = 2


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``occurrences`` of each ``term`` in ``processed_text``, counted per batch."""
    for batch in batches:
        _, codes, terms = _extract_terms(batch["processed_text"])
        occurrences = np.bincount(codes, minlength=len(terms))
        yield pa.record_batch([terms, occurrences], ["term", "occurrences"]).filter(
            pa.array(occurrences > 0)
        )


def encode_term_indices(texts: pa.Array, vocabulary: Sequence[str]) -> pa.ListArray:
    """Encode each text as sorted ``vocabulary`` indices, one per term occurrence. A null text gives an empty list."""
    row_indices, codes, terms = _extract_terms(texts)
    term_indices = (
        pc.index_in(terms, pa.array(vocabulary, terms.type))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    flat_indices = np.sort(
        (row_indices * len(vocabulary) + term_indices)[term_indices >= 0]
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * len(vocabulary))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (flat_indices % len(vocabulary)).astype(np.int32)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the output of :func:`_words`, extended with the bigrams of each text."""
    row_indices, codes, words = _words(texts)
    is_same_row = row_indices[:-1] == row_indices[1:]
    encoded_bigrams = pa.array(
        (codes[:-1] * len(words) + codes[1:])[is_same_row]
    ).dictionary_encode()
    first_codes, second_codes = np.divmod(
        encoded_bigrams.dictionary.to_numpy(), len(words)
    )
    bigrams = pc.binary_join_element_wise(
        words.take(first_codes), words.take(second_codes), pa.scalar(" ", words.type)
    )
    return (
        np.concatenate([row_indices, row_indices[1:][is_same_row]]),
        np.concatenate([codes, encoded_bigrams.indices.to_numpy() + len(words)]),
        pa.concat_arrays([words, bigrams]),
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of every word, in text order, and the dictionary of distinct words."""
    tokens = pc.split_pattern(texts, " ")
    encoded_tokens = tokens.flatten().dictionary_encode()
    split_tokens = pc.split_pattern_regex(encoded_tokens.dictionary, BETWEEN_WORDS)
    encoded_words = split_tokens.flatten().dictionary_encode()
    codes_by_token = pa.ListArray.from_arrays(
        split_tokens.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    row_indices = tokens.value_parent_indices().to_numpy()[
        codes_by_token.value_parent_indices().to_numpy()
    ]
    codes = codes_by_token.flatten().to_numpy().astype(np.int64)
    is_long_enough = (
        pc.utf8_length(encoded_words.dictionary).to_numpy() >= SHORTEST_WORD
    )[codes]
    return row_indices[is_long_enough], codes[is_long_enough], encoded_words.dictionary
