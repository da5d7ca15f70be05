"""Test that the number of rows sorted per task stays bounded, even with few shuffle partitions."""

from collections import Counter

from pyspark.sql import functions as F

from branchvoice.operators import partitioning
from branchvoice.operators.enrichment import correct_addresses
from branchvoice.operators.numbering import add_row_number_by_id
from branchvoice.sources.export_folder import read_csv_records

SINGLE_SHUFFLE_PARTITION = ("spark.sql.shuffle.partitions", "1")


def test_row_numbering_of_dense_ids_bounds_partition_size(spark, setting):
    with setting(*SINGLE_SHUFFLE_PARTITION):
        numbered_df = add_row_number_by_id(spark.range(1_000_000), "id", "key")
        correct_count = F.count_if(F.col("key") == F.col("id") + 1).alias("right")
        partition_counts = [
            row.right
            for row in numbered_df.groupBy(F.spark_partition_id())
            .agg(correct_count)
            .collect()
        ]
    assert sum(partition_counts) == 1_000_000
    assert max(partition_counts) <= 250_000


def test_csv_read_scales_partitions_with_line_count_and_preserves_order(
    spark, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 100)
    lines_by_path = {
        tmp_path / f"{part}.csv": ["part,line", *(f"{part},{n}" for n in range(99))]
        for part in range(6)
    }
    for path, lines in lines_by_path.items():
        path.write_text("\n".join(lines))
    with setting(*SINGLE_SHUFFLE_PARTITION):
        rows = (
            read_csv_records(spark, list(map(str, lines_by_path)))
            .orderBy("record_id")
            .collect()
        )
    assert [row.csv_text for row in rows] == [
        line for lines in lines_by_path.values() for line in lines
    ]
    # The upper bits of record_id hold the ID of the partition in which the record was sorted.
    assert max(Counter(row.record_id >> 33 for row in rows).values()) <= 200


def test_address_correction_bounds_partition_size(spark, setting, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 500)
    skewed_url_expr = "CASE id % 5 WHEN 0 THEN '7' WHEN 1 THEN NULL ELSE string(id % 1000) END AS branch_url"
    reviews_df = spark.range(6000).selectExpr(
        "id AS review_id", skewed_url_expr, "'old' AS branch_address"
    )
    addresses_df = spark.range(900).selectExpr(
        "string(id) AS branch_url", "concat('new ', id) AS address"
    )
    with setting(*SINGLE_SHUFFLE_PARTITION), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        rows = (
            correct_addresses(reviews_df, addresses_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    address_by_url = dict(addresses_df.collect())
    assert sorted(row.review_id for row in rows) == list(range(6000))
    assert all(
        row.branch_address == address_by_url.get(row.branch_url, "old") for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) <= 1000
