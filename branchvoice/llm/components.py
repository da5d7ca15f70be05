"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.llm.arrays import columns, rebatch_by_key
from branchvoice.llm.storing import compact_partitions
from branchvoice.operators.partitioning import join_lookup

STARS = "node long, root long"
LINKS_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where ``root`` is the smallest reachable node. Roots have no row.

    In each iteration, every task contracts its edges into star graphs. Edges whose root is itself connected to a
    smaller node are then redirected to that node. Edges are partitioned by their larger endpoint, so a large component
    stays distributed across all tasks.
    """
    star_edges = contract_partitions(edges.toDF("node", "root"))
    while True:
        star_edges = compact_partitions(
            contract_partitions(star_edges.repartition("node"))
        )
        labels = star_edges.select(
            F.explode(F.array("node", "root")).alias("root"),
            F.col("root").alias("claim"),
        )
        label_ranges = labels.groupBy("root").agg(
            F.min("claim").alias("smallest"), F.max("claim").alias("largest")
        )
        root_updates = compact_partitions(
            label_ranges.filter("smallest < largest").drop("largest")
        )
        if root_updates.isEmpty():
            return star_edges.distinct()
        with_updates = join_lookup(star_edges, root_updates, ["root"], "left", ["node"])
        star_edges = with_updates.select(
            "node", F.coalesce("smallest", "root").alias("root")
        )


def contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's (node, root) edges into star graphs, in batches of bounded size.

    Sorting makes the batching deterministic, so a retried task reproduces the lost output.
    """
    return edges.sortWithinPartitions("node").mapInArrow(_contract_batches, STARS)


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", LINKS_IN_MEMORY):
        yield pa.record_batch(
            list(compute_star_edges(*columns(edges, "node", "root"))), ["node", "root"]
        )
