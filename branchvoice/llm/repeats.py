"""Exact substring deduplication using a distributed, bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Windows are bucketed by their *anchor*, a minimizer: the
minimum hash over the window's n-grams. Identical windows therefore share a bucket. Consecutive windows usually do
too, and are shuffled together as one *segment*.

1. Shuffle the anchors without any text to find candidate segments, whose anchor occurs more than once.
2. Shuffle only the candidates with their bytes. Each task sorts the suffixes in its buckets and marks all but the first
   of each set of identical windows as duplicates. Hashes are only used for partitioning; equality is checked on bytes.
3. Join the duplicate windows back to their documents and remove them.

Identical segments are deduplicated map-side, so a text with many copies does not cause skew. If an anchor is still a
hot key, such as one in a boilerplate line, each of its windows is partitioned by its own hash instead.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.llm.arrays import (
    columns,
    positions_within_runs,
    find_runs,
    rebatch_by_key,
)
from branchvoice.llm.suffix_sorting import sort_suffixes
from branchvoice.llm.words import null_to_empty
from branchvoice.operators.partitioning import join_lookup, estimate_num_partitions
from branchvoice.sources import scratch

Batches = Iterator[pa.RecordBatch]

# The extent column bit-packs a segment's start offset, its window count minus one, and two batch-local flags.
WINDOW_BITS, FLAG_BITS = 7, 2
SHARED_IN_BATCH, SEEN_IN_BATCH = 1, 2
# The place column bit-packs a row's index among rows with the same id, and a byte offset into that row's text.
POSITION_BITS = 32
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTES_AT_ONCE = 1 << 16
BYTES_PER_SLAB = 1 << 15
ROWS_AT_ONCE = 1 << 13

ANCHORS = "anchor long, doc long, extent long"
SEGMENTS = "bucket long, doc long, place long, windows long, data binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
REMOVED = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, max_bucket: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the input.

    Occurrences are ordered by doc_id, then by start offset. For each input row, returns doc_id, n_bytes, removed (the
    merged byte ranges) and kept (the remaining bytes; a range boundary may split a UTF-8 character).
    Null text is treated as empty. Rows with the same id are separate documents, ordered by their bytes, so a duplicate
    row has its text removed; null ids sort last. Other columns are ignored. ``max_bucket`` is the segment count above
    which an anchor is treated as a hot key. It affects load balancing but not the result.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    doc_id = F.col("doc_id").cast("long")
    doc_key = F.coalesce(doc_id, F.lit((1 << 63) - 1))
    texts = docs.select(
        doc_key.alias("doc"), doc_id, null_to_empty("text").cast("binary").alias("data")
    )
    doc_window = Window.partitionBy("doc").orderBy(F.asc_nulls_last("doc_id"), "data")
    # Both joins below reuse this shuffle of the texts.
    numbered_texts = texts.withColumns(
        {
            "row": F.row_number().over(doc_window) - 1,
            "next": F.lead("doc").over(doc_window),
        }
    )

    with_candidates = numbered_texts.join(
        _find_candidate_segments(texts, min_bytes, max_bucket), "doc", "left"
    )
    segments = with_candidates.mapInArrow(
        partial(_extract_segments, min_bytes), SEGMENTS
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    duplicates = buckets.mapInArrow(
        partial(_find_duplicate_windows, min_bytes),
        "doc long, place long, windows long",
    )
    duplicates_by_doc = duplicates.groupBy("doc").agg(
        F.collect_list(F.struct("place", "windows")).alias("repeats")
    )
    return numbered_texts.join(duplicates_by_doc, "doc", "left").mapInArrow(
        partial(_remove_duplicate_ranges, min_bytes), RESULT
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, max_bucket: int
) -> DataFrame:
    """Collect each doc's segments whose anchor occurs more than once, flagging anchors that are hot keys."""
    # Only an anchor's first occurrence per batch must be co-located across batches. The rest can go to any partition.
    seen_in_batch = F.col("extent").bitwiseAND(SEEN_IN_BATCH) > 0
    partition_key = F.when(seen_in_batch, F.xxhash64("doc", "extent")).otherwise(
        F.col("anchor")
    )
    anchors = (
        _compute_anchors(texts, min_bytes)
        .repartition(partition_key)
        .sortWithinPartitions("anchor")
    )
    shared_anchors = scratch.stored(
        anchors.mapInArrow(_filter_shared_anchors, ANCHORS).coalesce(
            estimate_num_partitions(texts)
        )
    )
    anchor_counts = shared_anchors.groupBy("anchor").count()
    hot_anchors = scratch.stored(anchor_counts.filter(F.col("count") > max_bucket))
    candidates = join_lookup(
        shared_anchors, hot_anchors, ["anchor"], "left", ["doc", "extent"]
    )
    segment = F.struct("anchor", "extent", F.col("count").isNotNull().alias("common"))
    return candidates.groupBy("doc").agg(F.collect_list(segment).alias("segments"))


def _compute_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the anchor, doc and extent of each segment.

    The flags, and therefore the partition keys, depend on batching. Sorting keeps batches deterministic on task retry.
    """
    sorted_texts = texts.select("doc", "data").sortWithinPartitions("doc", "data")
    return sorted_texts.mapInArrow(partial(_emit_anchors, min_bytes), ANCHORS)


def _segments(texts: Iterable[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Split ``texts`` into segments and return arrays of their anchors, extents and text indices."""
    results = [np.empty((3, 0), np.int64)]
    for chunk_group in _iter_text_chunks(texts, min_bytes):
        text_indices, chunk_starts, chunks = zip(*chunk_group)
        first_hashes, min_hashes = _window_hashes(b"".join(chunks), min_bytes)
        offsets = np.cumsum([0, *map(len, chunks)])
        # Windows that cross a chunk boundary form separate runs, which are dropped.
        ends = offsets[1:] - min_bytes + 1
        can_extend = np.ones(len(min_hashes), bool)
        can_extend[ends - 1] = can_extend[offsets[1:-1] - 1] = False
        starts = np.flatnonzero(
            np.append(True, (min_hashes[:-1] != min_hashes[1:]) | ~can_extend[:-1])
        )
        segments_per_run = 1 + (
            (np.diff(starts, append=len(min_hashes)) - 1) >> WINDOW_BITS
        )
        starts = np.repeat(starts, segments_per_run) + (
            positions_within_runs(segments_per_run) << WINDOW_BITS
        )
        last_windows = np.diff(starts, append=len(min_hashes)) - 1
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        # An anchor that is still the minimum after leaving the window occurs twice, so the segment may repeat itself.
        has_repeated_anchor = np.logical_or.reduceat(
            np.append(first_hashes[:-1] == min_hashes[1:], False) & can_extend, starts
        )
        text_offsets = starts + (chunk_starts - offsets[:-1])[chunk_indices]
        extents = (
            text_offsets << WINDOW_BITS | last_windows
        ) << FLAG_BITS | SHARED_IN_BATCH * has_repeated_anchor
        results.append(
            np.stack(
                [min_hashes[starts], extents, np.take(text_indices, chunk_indices)]
            ).compress(starts < ends[chunk_indices], 1)
        )
    return tuple(np.concatenate(results, axis=1))


def _iter_text_chunks(
    texts: Iterable[bytes], min_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield lists of (text index, start, bytes) chunks to hash together, splitting long texts and grouping short ones."""
    chunk_group, group_bytes = [], 0
    for text_index, data in enumerate(texts):
        for start in range(0, len(data) - min_bytes + 1, BYTES_AT_ONCE):
            chunk = data[start : start + BYTES_AT_ONCE + min_bytes - 1]
            chunk_group.append((text_index, start, chunk))
            group_bytes += len(chunk)
            if group_bytes >= BYTES_PER_SLAB:
                yield chunk_group
                chunk_group, group_bytes = [], 0
    if chunk_group:
        yield chunk_group


def _window_hashes(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and the minimum n-gram hash of each window, both computed by doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * HASH_FACTOR
    ngram_size = 8
    while 4 * ngram_size <= min_bytes:
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-ngram_size] * HASH_FACTOR + hashes[ngram_size:]
        ) * HASH_FACTOR
        ngram_size = 2 * ngram_size
    min_hashes = hashes
    covered = 1
    num_ngrams = min_bytes - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return hashes[: len(min_hashes)].view(np.int64), min_hashes.view(np.int64)


def _emit_anchors(min_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        anchors, extents, text_indices = _segments(
            (data.as_py() for data in batch["data"]), min_bytes
        )
        doc_keys = batch["doc"].to_numpy()[text_indices]
        order = np.argsort(anchors)
        _, counts = find_runs(anchors[order])
        extents[order] |= SHARED_IN_BATCH * np.repeat(
            counts > 1, counts
        ) | SEEN_IN_BATCH * (positions_within_runs(counts) > 0)
        yield pa.record_batch([anchors, doc_keys, extents], ["anchor", "doc", "extent"])


def _filter_shared_anchors(batches: Batches) -> Batches:
    for table in rebatch_by_key(batches, "anchor", ROWS_AT_ONCE):
        anchors, extents = columns(table, "anchor", "extent")
        _, counts = find_runs(anchors)
        yield from table.filter(
            np.repeat(counts > 1, counts) | (extents & SHARED_IN_BATCH > 0)
        ).to_batches()


def _extract_segments(min_bytes: int, batches: Batches) -> Batches:
    """Yield the candidate segments with their bytes, or with null data if already seen in the same batch."""
    for batch in batches:
        seen, records = set(), []
        for doc_key, row_number, data, candidates in _iter_candidate_segments(
            batch, min_bytes
        ):
            for extent, anchor, is_hot in candidates:
                start, last_window = divmod(extent >> FLAG_BITS, 1 << WINDOW_BITS)
                position, segment = (
                    row_number << POSITION_BITS | start,
                    data[start : start + last_window + min_bytes],
                )
                parts = [(anchor, position, segment)]
                if is_hot and segment not in seen:
                    windows = (
                        segment[offset : offset + min_bytes]
                        for offset in range(last_window + 1)
                    )
                    parts = [
                        (zlib.crc32(window), position + offset, window)
                        for offset, window in enumerate(windows)
                    ]
                for bucket, offset, part in parts:
                    num_windows = len(part) - min_bytes + 1
                    records.append(
                        (doc_key, doc_key, offset, num_windows, None)
                        if part in seen
                        else (bucket, doc_key, offset, num_windows, part)
                    )
                    seen.add(part)
                seen.add(segment)
        if records:
            *int_columns, parts = zip(*records)
            arrays = [
                *(pa.array(values, pa.int64()) for values in int_columns),
                pa.array(parts, pa.binary()),
            ]
            yield pa.record_batch(arrays, ["bucket", "doc", "place", "windows", "data"])


def _iter_candidate_segments(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[tuple[int, int, bytes, list]]:
    """Yield each row's doc key, row number, text and (extent, anchor, is_hot) candidates, all in corpus order."""
    doc_keys, row_numbers = columns(batch, "doc", "row")
    segment_lists = batch["segments"]
    texts = batch["data"]
    has_next = batch["next"].is_valid().to_numpy(zero_copy_only=False)
    anchors, extents, hot_flags = (
        field.to_numpy(zero_copy_only=False) for field in segment_lists.values.flatten()
    )
    offsets = segment_lists.offsets.to_numpy()
    for i in np.lexsort([row_numbers, doc_keys]).tolist():
        indices, data = np.arange(offsets[i], offsets[i + 1]), texts[i].as_py()
        candidates = sorted(
            zip(
                extents[indices].tolist(),
                anchors[indices].tolist(),
                hot_flags[indices].tolist(),
            )
        )
        if row_numbers[i] or has_next[i]:
            # Rows with the same id share one candidate list, so recompute the segments that belong to this row.
            is_hot_by_anchor = {anchor: is_hot for _, anchor, is_hot in candidates}
            all_segments = zip(
                *(values.tolist() for values in _segments([data], min_bytes))
            )
            candidates = [
                (extent, anchor, is_hot_by_anchor[anchor])
                for anchor, extent, _ in all_segments
                if anchor in is_hot_by_anchor
            ]
        yield int(doc_keys[i]), int(row_numbers[i]), data, candidates


def _find_duplicate_windows(min_bytes: int, batches: Batches) -> Batches:
    """Yield runs of windows that also occur earlier in the corpus."""
    for table in rebatch_by_key(batches, "bucket", ROWS_AT_ONCE):
        sorted_table = table.sort_by([("doc", "ascending"), ("place", "ascending")])
        # Dictionary codes increase by first occurrence. Later copies of a segment are fully duplicated and skip the suffix sort.
        codes = (
            sorted_table["data"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        is_first = codes > np.maximum.accumulate(np.append(-1, codes[:-1]))
        yield _merge_adjacent_runs(
            *columns(sorted_table.filter(~is_first), "doc", "place", "windows")
        )

        segments = sorted_table.filter(is_first)
        buckets, doc_keys, positions, window_counts = columns(
            segments, "bucket", "doc", "place", "windows"
        )
        sizes = pc.binary_length(segments["data"]).to_numpy()
        segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_offsets = positions_within_runs(window_counts)
        data = b"".join(segments["data"].to_numpy())
        starts = (np.cumsum(sizes) - sizes)[segment_indices] + window_offsets
        suffix_array, differs_from_prev = sort_suffixes(
            data, starts, buckets[segment_indices], min_bytes
        )
        duplicates = np.sort(suffix_array[~differs_from_prev])
        yield _merge_adjacent_runs(
            doc_keys[segment_indices[duplicates]],
            positions[segment_indices[duplicates]] + window_offsets[duplicates],
            np.ones_like(duplicates),
        )


def _merge_adjacent_runs(
    doc_keys: np.ndarray, positions: np.ndarray, window_counts: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent runs of windows. The input must be sorted by doc and position."""
    run_starts, _ = find_runs(
        doc_keys, positions - (np.cumsum(window_counts) - window_counts)
    )
    return pa.record_batch(
        [
            doc_keys[run_starts],
            positions[run_starts],
            np.add.reduceat(window_counts, run_starts),
        ],
        ["doc", "place", "windows"],
    )


def _remove_duplicate_ranges(min_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        positions, window_counts = (
            field.to_numpy() for field in batch["repeats"].values.flatten()
        )
        offsets = batch["repeats"].offsets.to_pylist()
        removed_ranges = []
        remaining_texts = []
        for row_number, text, low, high in zip(
            batch["row"].to_pylist(), batch["data"], offsets, offsets[1:]
        ):
            data, boundaries = text.as_py(), []
            for position, num_windows in sorted(
                zip(positions[low:high].tolist(), window_counts[low:high].tolist())
            ):
                source_row, start = divmod(position, 1 << POSITION_BITS)
                if source_row == row_number and boundaries and start <= boundaries[-1]:
                    boundaries[-1] = start + num_windows - 1 + min_bytes
                elif source_row == row_number:
                    boundaries += start, start + num_windows - 1 + min_bytes
            removed_ranges.append(list(zip(boundaries[::2], boundaries[1::2])))
            remaining_texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(
                        [0, *boundaries[1::2]], [*boundaries[::2], len(data)]
                    )
                )
            )
        sizes = pc.binary_length(batch["data"]).cast(pa.int64())
        arrays = [
            batch["doc_id"],
            sizes,
            pa.array(removed_ranges, REMOVED),
            pa.array(remaining_texts, pa.binary()),
        ]
        yield pa.record_batch(arrays, ["doc_id", "n_bytes", "removed", "kept"])
