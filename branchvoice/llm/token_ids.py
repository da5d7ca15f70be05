"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from branchvoice.llm.memo import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
TRAILING_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]?$"
# Per-word encoding is enabled only if it produces the same ids as full-text encoding for this text.
PROBE_TEXT = " One\ttwo, THREE.\n4  fives\r\n\v\fÉté, größer. ÀÍ. it's (so). "
WORDS_PER_CALL = 256


class Encoder:
    """A text encoder with a per-word fast path for tokenizers that drop whitespace, fold case and split off punctuation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer, self._recall = Tokenizer.from_str(tokenizer_json), WordCache(
            self._tokenize
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        accented_codes = range(ord("ß"), ord("ÿ") + 1) if pre_tokenizer else ()
        self._spelling = {
            code: "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(chr(code)))
            for code in accented_codes
        }
        probe = pa.array([PROBE_TEXT])
        self._works_by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._encode_by_word(texts)
            if self._works_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids_per_text = [
            np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
        ]
        return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts through the word cache.

        Plain words are split into a lowercase stem and trailing punctuation. Other words are looked up whole.
        """
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        num_distinct = len(dict_encoded.dictionary)
        is_plain = pc.match_substring_regex(distinct_words, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.ascii_rtrim(distinct_words, TRAILING_PUNCTUATION),
            distinct_words,
        )
        punctuation = pc.if_else(
            pc.equal(stems, distinct_words),
            "",
            pc.utf8_slice_codeunits(distinct_words, -1),
        )
        part_tokens = self._recall(
            pa.concat_arrays(
                [pc.if_else(is_plain, pc.utf8_lower(stems), stems), punctuation]
            )
        )
        word_tokens = pc.binary_join_element_wise(
            part_tokens[:num_distinct],
            part_tokens[num_distinct:],
            pa.scalar(b"", part_tokens.type),
        )
        _, byte_offsets, ids = word_tokens.take(dict_encoded.indices).buffers()
        text_offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.offsets.to_numpy()]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID_DTYPE, count=text_offsets[-1]), text_offsets

    def _tokenize(self, parts: pa.Array) -> pa.Array:
        """Tokenize word parts. Stems need no further normalisation or splitting, so they go straight to the model."""
        is_stem = pc.match_substring_regex(parts, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        stems = parts.filter(is_stem)
        other_parts = parts.filter(~is_stem)
        ids = array("I")
        counts = array("q")
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        for stem in stems.to_numpy(zero_copy_only=False):
            tokens = tokenize(
                stem if stem.isascii() else stem.translate(translation_table)
            )
            ids.extend([token.id for token in tokens])
            counts.append(len(tokens))
        for start in range(0, len(other_parts), WORDS_PER_CALL):
            batch = (
                other_parts.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            counts.extend(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(batch)
                ).tolist()
            )
        input_order = (
            np.where(is_stem, np.cumsum(is_stem), len(stems) + np.cumsum(~is_stem)) - 1
        )
        return pack_token_ids(
            np.array(ids, TOKEN_ID_DTYPE), np.array(counts, np.int64)
        ).take(input_order)


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into sequences of the given ``lengths`` and pack each into one binary value."""
    offsets = np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
