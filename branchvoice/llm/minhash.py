"""Compact document fingerprints by one-permutation MinHash, using only native Spark expressions.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Empty bins are filled by optimal
densification (Shrivastava, 2017), and only a few low-order bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.values import evaluate_once, nested_literal
from branchvoice.llm.words import shingle_hashes

WORD_BITS = 64
HASH_BITS = 63
DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Build fingerprints of ``bins`` values of ``bits`` bits each. They are only comparable if the settings match."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < WORD_BITS
        ):
            raise ValueError(
                "Bins and bits must be powers of two, with at most 32 bits a bin and at least 64 in all"
            )

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column of ``docs``. Row count and order are preserved."""
        return docs.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the packed bins as an array of longs. Null texts and texts with no words share a distinct value."""
        return evaluate_once(
            evaluate_once(self._bin_minima(text), self._densify), self._pack
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints, from 0 to 1.

        Bins with different minima still collide with probability ``2 ** -bits``; the estimate corrects for this bias.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, WORD_BITS, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    @property
    def _value_bits(self) -> int:
        """The number of hash bits below the bin index."""
        return HASH_BITS - (self.bins.bit_length() - 1)

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftright(hash_value, self._value_bits)

    def _bin_minima(self, text: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A max-value sentinel per bin keeps every bin present."""
        max_value = (1 << self._value_bits) - 1
        sentinels = nested_literal(
            [i << self._value_bits | max_value for i in range(self.bins)], "array<long>"
        )
        hashes = F.transform(
            shingle_hashes(text, self.shingle_words),
            lambda h: F.shiftrightunsigned(h, 1),
        )

        def first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda h, i: ~self._bin(h).eqNullSafe(
                    self._bin(F.get(sorted_hashes, i - 1))
                ),
            )

        minima = evaluate_once(F.sort_array(F.concat(hashes, sentinels)), first_per_bin)
        return F.transform(
            minima, lambda h: F.when(h.bitwiseAND(max_value) != max_value, h)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence, which is the same for all documents.

        The sequence starts with hashed probes and falls back to all bins in hashed rank order, so it always terminates.
        """

        def find_donor_hash(bin_index: Column, non_empty: Column) -> Column:
            probes = (
                F.hash(bin_index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(DIRECT_PROBES)
            )
            ranked = F.transform(
                non_empty, lambda h: F.array(F.xxhash64(bin_index, self._bin(h)), h)
            )
            return F.coalesce(
                *(F.get(minima, probe) for probe in probes), F.array_min(ranked)[1]
            )

        return evaluate_once(
            F.filter(minima, lambda h: h.isNotNull()),
            lambda non_empty: F.transform(
                minima, lambda h, i: F.coalesce(h, find_donor_hash(i, non_empty))
            ),
        )

    def _pack(self, densified: Column) -> Column:
        """Pack bins into longs. Values are rehashed with the bin index, so bins sharing a donor collide independently."""
        bins_per_word = WORD_BITS // self.bits

        def low_bits(bin_index: Column) -> Column:
            return F.xxhash64(F.get(densified, bin_index), bin_index).bitwiseAND(
                (1 << self.bits) - 1
            )

        def pack_word(first_bin: Column) -> Column:
            fields = (
                F.shiftleft(low_bits(first_bin + offset), offset * self.bits)
                for offset in range(bins_per_word)
            )
            return reduce(lambda a, b: a.bitwiseOR(b), fields)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )


def to_hex(fingerprint: Column) -> Column:
    return F.array_join(
        F.transform(fingerprint, lambda word: F.format_string("%016x", word)), ""
    )
