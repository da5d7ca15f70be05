"""Near-duplicate text detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are deduplicated before the search, so a text with a billion copies costs no more than a unique one.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.values import nested_literal
from branchvoice.llm.components import connected_components
from branchvoice.llm.selection import row_key, select_document_copies
from branchvoice.llm.storing import compact_partitions
from branchvoice.llm.words import WORD_PATTERN, shingle_hashes
from branchvoice.operators.partitioning import join_lookup
from branchvoice.sources import scratch

FINGERPRINT_BITS = 64
HASHES_PER_CHUNK = (1 << 16) - 1
BUCKET_KEY = ["segment", "value"]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
) -> DataFrame:
    """Cluster near-duplicate documents and return doc_id, fingerprint and component_id.

    Fingerprints within Hamming distance ``max_distance`` are linked, and component_id is the smallest doc_id in the
    connected component. It is null only if every id in the component is null.

    Returns one row per input row, including duplicates. Null texts and texts without words get fingerprint 0 and are
    linked like any other. Extra input columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, num_segments)
    return clustered.select(
        "row.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` component: the document with the smallest id, with all its columns."""
    canonical = (
        _assign_components(docs, shingle_words, max_distance, num_segments)
        .filter("row = keeper")
        .select("row")
        .distinct()
    )
    return select_document_copies(
        docs, row_key("text"), canonical.withColumn("copies", F.lit(1))
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's key (``row``) and 64-bit SimHash fingerprint.

    A fingerprint bit is 1 if it is set in more than half of the text's shingle hashes.
    """
    keyed = docs.select(row_key("text").alias("row"), "text")
    hashes = F.when(
        F.col("text").rlike(WORD_PATTERN), shingle_hashes("text", shingle_words)
    ).alias("hashes")
    output_schema = keyed.select(
        "row", F.lit(0).cast("long").alias("fingerprint")
    ).schema
    return keyed.select("row", hashes).mapInArrow(_fingerprint_batches, output_schema)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all (fingerprint, other) pairs of the distinct ``fingerprints`` within Hamming distance ``max_distance``.

    A pair may appear more than once. Each fingerprint segment keys one hash table. Similar fingerprints must nearly
    match in at least one segment, so probing a small Hamming ball around each segment value finds every candidate. The
    full distance is verified in the join.

    Hot buckets, with more than ``max_bucket_size`` entries, are excluded from the bucket join. Their probes also
    enumerate the Hamming ball of the remaining bits and look up whole fingerprints. This is still exact, and the
    default threshold applies it wherever it is cheaper.
    """
    if not 1 <= num_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError("Take 1 to 64 segments and a distance of 0 or more")
    segment_bits = [
        range(
            FINGERPRINT_BITS * i // num_segments,
            FINGERPRINT_BITS * (i + 1) // num_segments,
        )
        for i in range(num_segments)
    ]
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    radii = [(max_distance - i) // num_segments for i in range(num_segments)]
    if max_bucket_size is None:
        max_bucket_size = sum(
            comb(FINGERPRINT_BITS - len(segment_bits[0]), num_flips)
            for num_flips in range(max_distance + 1)
        )

    home_buckets = _generate_probes(
        fingerprints, segment_bits, [min(radius, 0) for radius in radii]
    )
    index = home_buckets.select(*BUCKET_KEY, F.col("fingerprint").alias("other"))
    probes = _generate_probes(fingerprints, segment_bits, radii)
    hot_buckets = compact_partitions(
        index.groupBy(BUCKET_KEY).count().filter(F.col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        candidates = probes.join(index, BUCKET_KEY)
    else:
        cold_index = join_lookup(
            index, hot_buckets, BUCKET_KEY, "left", ["other"]
        ).filter("count IS NULL")
        hot_probes = join_lookup(
            probes, hot_buckets, BUCKET_KEY, "inner", ["fingerprint"]
        )
        expanded = _expand_probe_candidates(
            hot_probes, segment_bits, radii, max_distance
        )
        hot_matches = expanded.join(
            fingerprints.select(F.col("fingerprint").alias("other")),
            "other",
            "left_semi",
        )
        candidates = probes.join(cold_index, BUCKET_KEY).unionByName(hot_matches)
    pairs = candidates.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )
    return pairs.filter("flip != 0 OR other < fingerprint").select(
        "fingerprint", "other"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each document's key, its fingerprint and the smallest key in its connected component (``keeper``)."""
    doc_fingerprints = scratch.stored(compute_fingerprints(docs, shingle_words))
    fingerprints = compact_partitions(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    )
    roots = connected_components(
        find_similar_pairs(
            fingerprints.select("fingerprint"), max_distance, num_segments
        )
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = compact_partitions(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = components.groupBy("root").agg(F.min("row").alias("keeper"))
    assignments = join_lookup(
        components, canonical_keys, ["root"], "inner", ["fingerprint"]
    ).select("fingerprint", "keeper")
    return join_lookup(doc_fingerprints, assignments, ["fingerprint"], "inner", ["row"])


def _generate_probes(
    fingerprints: DataFrame, segment_bits: Sequence[range], radii: Sequence[int]
) -> DataFrame:
    """Generate a probe for each bucket within each segment's radius.

    For any two buckets, only the one with the larger value probes the other, which halves the work.
    """
    probe_masks = [
        {"segment": i, "mask": _build_bitmask(bits), "flip": flip}
        for i, (bits, radius) in enumerate(zip(segment_bits, radii))
        for flip in _hamming_ball_masks(bits, radius)
    ]
    exploded = fingerprints.select(
        "fingerprint",
        F.inline(
            nested_literal(
                probe_masks, "array<struct<segment int, mask long, flip long>>"
            )
        ),
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return (
        exploded.withColumn("value", segment_value.bitwiseXOR(F.col("flip")))
        .filter(F.col("value") <= segment_value)
        .drop("mask")
    )


def _expand_probe_candidates(
    probes: DataFrame,
    segment_bits: Sequence[range],
    radii: Sequence[int],
    max_distance: int,
) -> DataFrame:
    """Expand each probe to every possible ``other`` fingerprint in its bucket that is within ``max_distance``."""

    def expand_probes(segment: int, num_flips: int) -> DataFrame:
        remaining_masks = _hamming_ball_masks(
            [
                bit
                for bit in range(FINGERPRINT_BITS)
                if bit not in segment_bits[segment]
            ],
            max_distance - num_flips,
        )
        segment_probes = probes.filter(
            (F.col("segment") == segment) & (F.bit_count("flip") == num_flips)
        )
        exploded = segment_probes.withColumn(
            "rest", F.explode(nested_literal(remaining_masks, "array<long>"))
        )
        return exploded.withColumn("other", F.expr("fingerprint ^ flip ^ rest")).drop(
            "rest"
        )

    expansions = (
        expand_probes(segment, num_flips)
        for segment, radius in enumerate(radii)
        for num_flips in range(radius + 1)
    )
    return reduce(DataFrame.unionByName, expansions)


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [
        _build_bitmask(flipped_bits)
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given ``bits`` set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            [batch["row"], _majority_vote_bits(batch["hashes"])], ["row", "fingerprint"]
        )


def _majority_vote_bits(hashes: pa.Array) -> pa.Array:
    values = hashes.values.to_numpy()
    offsets = hashes.offsets.to_numpy()
    votes = np.zeros((len(hashes), FINGERPRINT_BITS), np.int64)
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        for chunk_start in range(start, end, HASHES_PER_CHUNK):
            bits = np.unpackbits(
                values[chunk_start : min(end, chunk_start + HASHES_PER_CHUNK)].view(
                    np.uint8
                )
            )
            votes[row] += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
    return pa.array(np.packbits(2 * votes > np.diff(offsets)[:, None]).view(np.int64))
