"""Split texts into sentences of normalised lowercase words, using vectorised operations on code points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from branchvoice.llm.arrays import positions_within_runs, find_runs

SENTENCE_TERMINATORS = [ord(char) for char in ".!?"]
WORD_SEPARATORS = [ord(char) for char in ",;:/—"]
MIN_SPELLED_LETTERS = 4
TEXTS_PER_BATCH = 32
# Words and sentences longer than these limits are split, which bounds the size of a training example.
WORD_LETTERS, SENTENCE_WORDS = 32, 24


def split_sentences(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return the source text index and the lowercase words of each sentence.

    Digits and most symbols inside words are dropped and spelled-out words are joined: ``f.o-o*l`` and ``f o o l``
    both become ``fool``. Inserted letters are left for the kernel to handle.
    """
    text_indices = [np.empty(0, np.int64)]
    sentences = [pa.array([], pa.list_(pa.string()))]
    for batch_start in range(0, len(texts), TEXTS_PER_BATCH):
        batch = [
            (text or "").lower() + "\n"
            for text in texts.slice(batch_start, TEXTS_PER_BATCH).to_pylist()
        ]
        positions, batch_sentences = _tokenize_sentences("".join(batch))
        text_indices.append(
            batch_start
            + np.searchsorted(
                np.cumsum([len(text) for text in batch]), positions, side="right"
            )
        )
        sentences.append(batch_sentences)
    return np.concatenate(text_indices), pa.concat_arrays(sentences)


def _tokenize_sentences(text: str) -> tuple[np.ndarray, pa.ListArray]:
    """Return the start offset and the words of each sentence."""
    chars = np.frombuffer(text.encode("utf-32-le"), "<U1")
    code_points = chars.view("<u4")
    is_separator = np.char.isspace(chars) | np.isin(
        code_points, WORD_SEPARATORS, kind="sort"
    )
    letter_positions = np.flatnonzero(np.char.isalpha(chars))
    sentence_breaks = np.flatnonzero(
        (code_points == ord("\n"))
        | is_separator
        & np.isin(np.roll(code_points, 1), SENTENCE_TERMINATORS, kind="sort")
    )

    word_starts, word_lengths = find_runs(
        np.cumsum(is_separator, dtype=np.int32)[letter_positions]
    )
    _, run_lengths = find_runs(
        word_lengths == 1,
        np.searchsorted(sentence_breaks, letter_positions[word_starts]),
    )
    is_continuation = (
        (word_lengths == 1)
        & (positions_within_runs(run_lengths) > 0)
        & np.repeat(run_lengths >= MIN_SPELLED_LETTERS, run_lengths)
    )
    word_starts = _split_long_runs(
        word_starts[~is_continuation], len(letter_positions), WORD_LETTERS
    )
    sentence_starts = _split_long_runs(
        find_runs(np.searchsorted(sentence_breaks, letter_positions[word_starts]))[0],
        len(word_starts),
        SENTENCE_WORDS,
    )

    delimited_text = (
        np.insert(code_points[letter_positions], word_starts, ord(" "))
        .tobytes()
        .decode("utf-32-le")
    )
    words = pc.split_pattern(delimited_text, " ").values[1:]
    return letter_positions[word_starts[sentence_starts]], pa.ListArray.from_arrays(
        np.append(sentence_starts, len(word_starts)), words
    )


def _split_long_runs(starts: np.ndarray, end: int, max_length: int) -> np.ndarray:
    chunks_per_run = -(-np.diff(starts, append=end) // max_length)
    return np.repeat(starts, chunks_per_run) + max_length * positions_within_runs(
        chunks_per_run
    )
