import random

import pytest
from pyspark.sql import functions as F

from branchvoice.operators.numbering import add_row_number_by_id, add_row_number
from branchvoice.operators.partitioning import (
    Salting,
    join_lookup,
    repartition_small_input,
)
from branchvoice.sources.inputs import InputTables
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import make_df

DISABLE_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")
DISABLE_COALESCE = ("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share one hot key and another third have a null key."""
    key = F.when(F.col("id") < 4000, "hot").when(
        F.col("id") < 8000, (F.col("id") % 500).cast("string")
    )
    return spark.range(12_000).withColumn("key", key)


@pytest.fixture
def labels(spark):
    keys = ["hot", "hot", None, *map(str, range(400))]
    return make_df(
        spark,
        [{"key": key, "label": i} for i, key in enumerate(keys)],
        {"key": "string", "label": "int"},
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, labels, setting, how):
    with setting(*DISABLE_BROADCAST):
        joined_df = join_lookup(skewed, labels, ["key"], how, ["id"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed.join(labels, "key", how))


def test_salting_distributes_hot_keys_across_partitions(skewed, labels, setting):
    assert len(Salting.measure(skewed, ["key"]).slices) == 2
    with setting(*DISABLE_BROADCAST), setting(*DISABLE_COALESCE):
        joined_df = join_lookup(skewed, labels, ["key"], "left", ["id"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_small_lookup_is_broadcast(skewed, labels):
    plan = get_physical_plan(join_lookup(skewed, labels, ["key"], "left", ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_small_inputs_are_repartitioned_for_parallelism(
    spark, medium_dir, setting
):
    reviews = InputTables(spark, medium_dir).read("raw_reviews")
    has_idle_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in get_physical_plan(repartition_small_input(reviews, "review_id"))
    ) == has_idle_cores
    with setting("spark.sql.files.openCostInBytes", "1"):
        assert "Exchange" not in get_physical_plan(
            repartition_small_input(reviews, "review_id")
        )


def test_row_numbers_are_consecutive_across_partitions(spark, setting):
    rng = random.Random(3)
    pairs = [
        (rng.choice(["hot"] * 3 + ["B", "a", "é", "😀", "￮", None]), n)
        for n in range(3000)
    ]
    df = make_df(
        spark,
        [{"name": name, "n": n} for name, n in pairs],
        {"name": "string", "n": "int"},
    )
    with setting(*DISABLE_COALESCE):
        numbered_df = add_row_number(df.repartition(5), ["name", "n"], "key")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    sorted_pairs = sorted(pairs, key=lambda pair: (pair[0] or "", pair[1]))
    assert numbered_df.orderBy("key").collect() == [
        (*pair, key) for key, pair in enumerate(sorted_pairs, 1)
    ]


def test_row_number_by_id_handles_dense_and_sparse_ids(spark, setting):
    rng = random.Random(4)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-500, 500),
        *(rng.getrandbits(62) for _ in range(1000)),
    ]
    df = make_df(
        spark, [{"row_id": row_id} for row_id in ids], {"row_id": "bigint"}
    ).repartition(5)
    with setting(*DISABLE_COALESCE), setting(*DISABLE_BROADCAST):
        numbered_df = add_row_number_by_id(df, "row_id", "key")
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        assert dict(numbered_df.collect()) == {
            row_id: key for key, row_id in enumerate(sorted(ids), 1)
        }


def test_row_numbers_and_salts_are_deterministic_after_shuffle_output_loss(
    spark, skewed, labels, setting
):
    with setting(*DISABLE_COALESCE), setting(*DISABLE_BROADCAST):
        numbered_df = add_row_number_by_id(
            add_row_number(skewed, ["key", "id"], "by_key"), "id", "by_id"
        )
        joined_df = join_lookup(numbered_df, labels, ["key"], "inner", ["id"])
        expected = sorted(joined_df.collect())
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(joined_df.collect()) == expected
