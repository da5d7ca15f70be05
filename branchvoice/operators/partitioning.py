"""Partition sizing and skew handling.

A single head office can account for a third of all reviews, so joins here use broadcasting or salting to avoid
sending all rows of a hot key to one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.functions.values import nested_literal

SALT = "_salt"
# Any key outside the top 1,000 has under 0.1% of the rows, which adaptive query execution (AQE) can handle.
MAX_HOT_KEYS = 1000
HOT_SHARE_OF_PARTITION = 0.25
# Slices (salt buckets) are hash-partitioned, so a balanced load needs many more slices than partitions.
SLICES_PER_PARTITION = 16
MIN_SLICES = 1024
MIN_BYTES_PER_TASK = 128 << 10
BYTES_PER_FIXED_PARTITION = 16 << 20
ROWS_PER_SORT = 125_000


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_num_partitions(df: DataFrame) -> int:
    """Choose a partition count from the size of ``df``, for a fixed partitioning that AQE must not change."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // BYTES_PER_FIXED_PARTITION,
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def repartition_small_input(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition an input whose files are too small to use every core. Larger inputs and streams are not shuffled."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if (
        num_tasks < 2
        or size_bytes >= num_cores * _get_sql_conf(spark).filesOpenCostInBytes()
    ):
        return df
    return df.repartition(num_tasks, row_id)


def repartition_for_sort(
    df: DataFrame, row_count: int, *key: str, by_range: bool = False
) -> DataFrame:
    """Repartition ``df`` by ``key`` so that the rows sorted per task stay bounded as ``row_count`` grows.

    AQE sizes partitions by compressed bytes and does not add partitions, so it is only relied on for small tables.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(row_count / ROWS_PER_SORT)
    repartition = df.repartitionByRange if by_range else df.repartition
    is_small = num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return repartition(*key) if is_small else repartition(num_tasks, *key)


@dataclass(frozen=True)
class Salting:
    """Salting plan for the hot values of ``key``. ``slices`` maps each hot key's hash to its salt bucket count."""

    key: Sequence[str]
    slices: dict[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], num_partitions: int | None = None
    ) -> "Salting":
        """Count rows per key and allocate salt buckets to keys that would fill a large share of one partition.

        ``num_partitions`` defaults to the session's shuffle partition count.
        """
        key_counts = df.select(F.xxhash64(*key).alias("hash")).rollup("hash").count()
        top_counts = dict(
            key_counts.orderBy(F.desc("count"), "hash")
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        total_rows = top_counts.pop(None, 0)
        num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
        rows_per_bucket = max(
            1.0, total_rows / max(SLICES_PER_PARTITION * num_partitions, MIN_SLICES)
        )
        hot_threshold = max(1.0, HOT_SHARE_OF_PARTITION * total_rows / num_partitions)
        return cls(
            key,
            {
                key_hash: math.ceil(n / rows_per_bucket)
                for key_hash, n in top_counts.items()
                if n > hot_threshold
            },
        )

    @property
    def join_key(self) -> list[str]:
        return [*self.key, SALT] if self.slices else list(self.key)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.key).isin(list(self.slices))

    def split(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Assign each row to a salt bucket of its key by hashing ``row_id``, so task retries are deterministic."""
        return (
            df.withColumn(SALT, F.pmod(F.hash(*row_id), self._slice_count()))
            if self.slices
            else df
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        if not self.slices:
            return lookup
        return lookup.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._slice_count() - 1))
        )

    def _slice_count(self) -> Column:
        key_hash = F.xxhash64(*self.key)
        hot_hashes = list(self.slices)
        bucket_counts = F.map_from_arrays(
            nested_literal(hot_hashes, "array<bigint>"),
            nested_literal([*self.slices.values()], "array<int>"),
        )
        return F.when(self.is_hot(), bucket_counts[key_hash]).otherwise(1)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    row_id: Sequence[str],
    keys_from: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Inner- or left-join a large ``df`` with skewed keys to a ``lookup`` table of any size.

    The lookup is broadcast if it fits the session's threshold. Otherwise a shuffle join is used, with hot keys
    salted by the ``row_id`` columns. Pass ``keys_from`` to detect hot keys on a DataFrame that is cheaper to read
    than ``df``. Set ``wide`` for wide rows, such as those with text, to use enough partitions to bound each sort.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    key_source = df if keys_from is None else keys_from
    num_tasks = math.ceil(key_source.count() / ROWS_PER_SORT) if wide else 0
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    salting = Salting.measure(key_source, key, max(num_tasks, shuffle_partitions))
    left, right = salting.split(df, row_id), salting.replicate(lookup)
    if num_tasks > shuffle_partitions:
        left, right = (
            side.repartition(num_tasks, *salting.join_key) for side in (left, right)
        )
    return left.join(right, salting.join_key, how).drop(SALT)
