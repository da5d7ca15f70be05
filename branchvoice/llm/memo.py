"""Per-worker memoization of expensive word-level computations, with bounded memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from branchvoice.llm.arrays import find_runs

T = TypeVar("T")

MAX_CACHED_WORDS = 600_000
TEXT_BYTES_PER_CHUNK = 9 << 20


class WordCache:
    """Memoize ``compute`` for the first ``MAX_CACHED_WORDS`` distinct words, which soon include all frequent ones."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = []

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        values = pa.concat_arrays(
            [*self._values, self._compute(encoded.dictionary[num_cached:])]
        )
        self._words, self._values = encoded.dictionary[:MAX_CACHED_WORDS], [
            values[:MAX_CACHED_WORDS]
        ]
        return values.take(encoded.indices[num_cached:])


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and reuses the result.

    This relies on workers keeping a broadcast variable's value between tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of a few megabytes each, releasing unused memory to the OS in between."""
    for start, length in zip(
        *find_runs(
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
            // TEXT_BYTES_PER_CHUNK
        )
    ):
        yield slice(start, start + length)
        pa.default_memory_pool().release_unused()
