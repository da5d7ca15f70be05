"""Materialize intermediate results of the corpus operators in the cluster's shared scratch directory."""

from pyspark.sql import DataFrame

from branchvoice.operators.partitioning import estimate_size_bytes
from branchvoice.sources import scratch

MIN_FILE_BYTES = 8 << 20
MAX_FILES = 1 << 30


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a potentially small shuffle result by size and materialize it, avoiding one small file per partition."""
    with scratch.cached(df) as cached_df:
        # Only a plan created after the cache is populated has accurate size statistics.
        size_bytes = estimate_size_bytes(cached_df.select("*"))
        return scratch.stored(
            cached_df.coalesce(1 + min(size_bytes // MIN_FILE_BYTES, MAX_FILES))
        )
