"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A 5,000-token document is split into sequences of 4,096, 512, 256, 128 and 8 tokens. Batches are sampled from buckets
of equal-length sequences, so no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.llm.memo import cache_per_worker, iter_text_slices
from branchvoice.llm.token_ids import Encoder, pack_token_ids
from branchvoice.llm.words import null_to_empty

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
# Sequence id layout, from high to low bits: bucket, shard within the bucket, position within the shard.
SHARD_BITS, PLACE_BITS = 16, 40


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Return one row per training sequence, using :func:`tokenize_and_split` and :func:`assign_length_buckets`."""
    return assign_length_buckets(
        tokenize_and_split(docs, tokenizer_path, end_id, max_length), seed
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the tokens into power-of-two chunks, longest first.

    Returns doc_id, start, length, doc_tokens and token_ids (little-endian unsigned 32-bit integers), without a
    shuffle. A null or empty text yields one chunk containing only ``end_id``. Duplicate rows and rows with null ids
    are processed too. Columns other than doc_id and text are ignored. The tokenizer file is read on the driver only.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, offsets = get_encoder().encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
                yield _decompose_by_length(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def assign_length_buckets(chunks: DataFrame, seed: int = 42) -> DataFrame:
    """Treat each chunk as a sequence and add its bucket (log2 of the length), sequence_id and offset (always 0).

    Sorting by sequence_id orders rows by bucket, then pseudorandomly by ``seed`` within each bucket. Ids are assigned
    per shard of a bucket, so they are not consecutive. Duplicate chunks get distinct ids.
    """
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    seeded_hash = F.xxhash64(F.lit(seed), "doc_id", "start")
    shard = F.shiftleft(bucket, SHARD_BITS) + F.pmod(
        seeded_hash, F.lit(1 << SHARD_BITS)
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard).orderBy(seeded_hash, "doc_id", "start", "doc_tokens")
    )
    sequence_id = F.shiftleft(shard, PLACE_BITS) + row_number - 1
    return chunks.withColumns(
        {"sequence_id": sequence_id, "offset": F.lit(0).cast("long"), "bucket": bucket}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, partitioned by length. ``path`` must not already exist."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _decompose_by_length(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    powers = max_length >> np.arange(max_length.bit_length())
    counts = (doc_lengths[:, None] & powers > 0).astype(np.int64)
    counts[:, 0] = doc_lengths // max_length
    lengths = np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    starts = (
        np.cumsum(lengths)
        - lengths
        - (np.cumsum(doc_lengths) - doc_lengths)[doc_indices]
    )
    arrays = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        pack_token_ids(token_ids, lengths).cast(pa.binary()),
    ]
    return pa.record_batch(
        arrays, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )
