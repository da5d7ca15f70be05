"""Near-duplicate vector detection with NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one node. Each node has a list of approximate nearest neighbours, initialised
from random projections and random pairs. Each iteration compares neighbours of neighbours and keeps the closest.
Recall against a brute-force sample decides whether to continue. Final entries that meet the threshold become links.

A node whose links fill the maximum list size is *saturated*. Its links are counted exactly, without materialising
pairs: it is compared with every node it could link to, and any components found to be linked are merged.
"""

import math
import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.llm.arrays import columns, find_runs, rebatch_by_key
from branchvoice.llm.components import connected_components
from branchvoice.llm.neighbour_lists import (
    GRAPH_SCHEMA,
    VECTORS_PER_BATCH,
    Batches,
    NeighbourListConfig,
    Vectors,
    count_links,
    project,
)
from branchvoice.llm.storing import compact_partitions
from branchvoice.operators.partitioning import Salting, join_lookup

MIN_GAIN = 0.002
TILE = 512
REACH_TILE = 2048
# Pads the search radius by more than the rounding error of acos near 1.
ANGLE_MARGIN = 1e-6
COUNT_KEY = ["crowd", "root", "node", "saturated"]


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Iteration stops once few new links are found and recall is at least ``target_recall``.

    Recall is estimated by comparing ``audit_size`` vectors, sampled by hash, with all others. While it is below target,
    each iteration also adds ``trees`` new random projections. At most ``max_steps`` iterations are run, and a warning
    is issued if the final recall is below target.
    """

    list_size: int = 8
    max_list_size: int = 32
    trees: int = 6
    audit_size: int = 2048
    target_recall: float = 0.99
    max_steps: int = 12
    seed: int = 42


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link (vec_id, embedding, label) rows that have the same label and a cosine similarity of at least ``threshold``.

    Returns vec_id, n_links, component_id (the smallest reachable id), kept and audited_recall for every input row.
    audited_recall is the mean fraction of true links counted for the sampled vectors.
    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a non-finite value.
    Vectors of different dimensions are not compared. Duplicate rows link to each other. A null id is never treated as
    the smallest id and is never kept. Extra columns are ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie between -1 and 1")
    keyed_df = _add_block_and_node_keys(embeddings)
    node_aggs = [
        F.first("block").alias("block"),
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("least_id"),
    ]
    nodes = compact_partitions(
        keyed_df.filter("usable")
        .groupBy("node")
        .agg(*node_aggs, F.count("*").alias("copies"))
    )
    ground_truth = _compute_ground_truth(nodes, threshold, descent)
    graph = _run_nn_descent(
        nodes.select("node", "block", "vector"), ground_truth, threshold, descent
    )

    roots = connected_components(graph.filter("cosine IS NULL").select("node", "other"))
    links = graph.filter(F.col("cosine") >= threshold)
    is_saturated = F.count("*") >= descent.max_list_size
    densities = links.groupBy("node").agg(
        F.when(is_saturated, F.min("cosine")).alias("density")
    )
    assigned_nodes = nodes.join(roots, "node", "left").join(densities, "node", "left")
    assigned_nodes = compact_partitions(
        assigned_nodes.withColumn("root", F.coalesce("root", "node"))
    )

    counts = _count_graph_links(links, assigned_nodes.filter("density IS NULL"))
    if not assigned_nodes.filter("density IS NOT NULL").isEmpty():
        exact_counts = compact_partitions(
            _count_saturated_links(assigned_nodes, threshold)
        )
        # Avoid double counting: a saturated node's count in its own cluster already includes all its links.
        counts = counts.union(
            exact_counts.filter("crowd = root OR NOT saturated").select("node", "links")
        )
        assigned_nodes = _merge_components(
            assigned_nodes, exact_counts.filter("crowd != root").select("crowd", "root")
        )
    component_ids = assigned_nodes.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    node_components = join_lookup(
        assigned_nodes.select("node", "root", "copies"),
        component_ids,
        ["root"],
        "inner",
        ["node"],
    )
    outcome = compact_partitions(
        node_components.join(
            counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    )
    recall = _evaluate_count_recall(outcome, ground_truth)
    if recall < descent.target_recall:
        warnings.warn(f"NN-descent ended with a recall of {recall:.3f}", stacklevel=2)
    result = join_lookup(
        keyed_df.select("vec_id", "node"), outcome, ["node"], "left", ["vec_id"]
    )
    component_id = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _add_block_and_node_keys(embeddings: DataFrame) -> DataFrame:
    """Add ``block``, a blocking key for comparable rows, and ``node``, a 64-bit hash shared by exact duplicates."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = F.coalesce(
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0),
        F.lit(False),
    )
    block = F.xxhash64(F.col("label").isNull(), "label", F.size(vector))
    derived_cols = {
        "usable": is_valid,
        "block": block,
        "node": F.xxhash64(block, vector),
        "vector": vector,
    }
    return embeddings.withColumns(derived_cols).select("vec_id", *derived_cols)


def _run_nn_descent(
    nodes: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
) -> DataFrame:
    list_config = NeighbourListConfig(
        threshold, descent.list_size, descent.max_list_size
    )

    def generate_candidates(iteration: int) -> DataFrame:
        trees = range(iteration * descent.trees, (iteration + 1) * descent.trees)
        projected = nodes.mapInArrow(
            partial(project, trees, descent.seed),
            f"{nodes.schema.toDDL()}, tree long, code long",
        )
        # Neighbours of neighbours rarely cross a projection's first hyperplanes, so add random pairs that do.
        shuffled = nodes.withColumns(
            {
                "tree": F.lit(-1),
                "code": F.xxhash64("node", F.lit(descent.seed), F.lit(iteration)),
            }
        )
        sort_cols = ["tree", "block", "code", "node"]
        sorted_df = (
            projected.union(shuffled)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        return sorted_df.mapInArrow(list_config.compare_windows, GRAPH_SCHEMA)

    def merge_neighbour_lists(entries: DataFrame) -> DataFrame:
        return compact_partitions(
            entries.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(list_config.merge, GRAPH_SCHEMA)
        )

    graph = merge_neighbour_lists(generate_candidates(0))
    link_count, recall = _evaluate_graph_recall(graph, ground_truth, list_config)
    for step in range(1, descent.max_steps + 1):
        candidates = graph.union(_run_local_joins(graph, nodes, list_config))
        graph = merge_neighbour_lists(
            candidates
            if recall >= descent.target_recall
            else candidates.union(generate_candidates(step))
        )
        previous_count, (link_count, recall) = link_count, _evaluate_graph_recall(
            graph, ground_truth, list_config
        )
        if (
            link_count <= previous_count * (1 + MIN_GAIN)
            and recall >= descent.target_recall
        ):
            break
    return graph


def _run_local_joins(
    graph: DataFrame, nodes: DataFrame, list_config: NeighbourListConfig
) -> DataFrame:
    """Compare each pivot's forward and reverse neighbours. Pivots with a high in-degree are salted to limit skew."""
    entries = graph.filter("cosine IS NOT NULL")
    forward = entries.select(
        F.col("node").alias("pivot"),
        F.col("other").alias("node"),
        F.lit(False).alias("reverse"),
    )
    reverse = entries.select(
        F.col("other").alias("pivot"), "node", F.lit(True).alias("reverse")
    )
    pivot_salting = Salting.measure(reverse, ["pivot"])
    salted = pivot_salting.replicate(forward).union(
        pivot_salting.split(reverse, ["node"])
    )
    members = salted.select(
        F.xxhash64(*pivot_salting.join_key).alias("group"), "reverse", "node"
    )
    # The same high-degree nodes are also the hot keys in the vector join, so reuse their salt counts.
    node_salting = Salting(["node"], pivot_salting.slices)
    with_vectors = node_salting.split(members, ["group"]).join(
        node_salting.replicate(nodes.drop("block")), node_salting.join_key
    )
    groups = with_vectors.repartition("group").sortWithinPartitions(
        "group", "reverse", "node"
    )
    return groups.mapInArrow(list_config.compare_neighbours, GRAPH_SCHEMA)


def _compute_ground_truth(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Count linked nodes (``due``) and rows (``due_rows``) by brute force for each sampled node that has links."""
    sample = (
        nodes.orderBy(F.xxhash64(F.lit(descent.seed), "node"))
        .limit(descent.audit_size)
        .toArrow()
    )
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_matches(batches: Batches) -> Batches:
        query_vectors = Vectors(sample_broadcast.value["vector"])
        query_ids, query_blocks, query_copies = columns(
            sample_broadcast.value, "node", "block", "copies"
        )
        for batch in batches:
            vectors, (blocks, copies) = Vectors(batch["vector"]), columns(
                batch, "block", "copies"
            )
            weights = np.column_stack([np.ones_like(copies), copies])
            for block in np.intersect1d(blocks, query_blocks):
                queries = np.flatnonzero(query_blocks == block)
                targets = np.flatnonzero(blocks == block)
                hits = count_links(
                    query_vectors.matrix(queries),
                    vectors.matrix(targets),
                    weights[targets],
                    threshold,
                )
                yield pa.record_batch(
                    [query_ids[queries], query_copies[queries], *hits.T],
                    ["node", "copies", "hits", "rows"],
                )

    hits = nodes.mapInArrow(
        count_matches, "node long, copies long, hits long, rows long"
    ).filter("hits > 0")
    counts_excluding_self = [
        (F.sum("hits") - 1).alias("due"),
        (F.sum("rows") - F.max("copies")).alias("due_rows"),
    ]
    return compact_partitions(
        hits.groupBy("node").agg(*counts_excluding_self).filter("due > 0")
    )


def _evaluate_graph_recall(
    graph: DataFrame, ground_truth: DataFrame, list_config: NeighbourListConfig
) -> tuple[int, float]:
    """Return the number of links in ``graph`` and the mean recall over the sampled nodes.

    Saturated nodes are excluded from recall: their links do not depend on NN-descent and would mask misses elsewhere.
    """
    found_links = graph.filter(F.col("cosine") >= list_config.threshold).select(
        "node", F.lit(1).alias("found")
    )
    combined = found_links.unionByName(ground_truth, allowMissingColumns=True)
    node_counts = combined.groupBy("node").agg(
        F.count("found").alias("found"), F.max("due").alias("due")
    )
    node_recall = F.when(
        F.col("found") < list_config.max_size, F.col("found") / F.col("due")
    )
    link_count, recall = node_counts.agg(F.sum("found"), F.avg(node_recall)).first()
    return link_count or 0, 1.0 if recall is None else recall


def _evaluate_count_recall(outcome: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall of the link counts in ``outcome`` over the sampled nodes."""
    node_recall = F.coalesce("links", F.lit(0)) / F.col("due_rows")
    return (
        outcome.join(F.broadcast(ground_truth), "node")
        .agg(F.coalesce(F.avg(node_recall), F.lit(1.0)))
        .first()[0]
    )


def _merge_components(assigned_nodes: DataFrame, root_edges: DataFrame) -> DataFrame:
    """Assign a common root to all components connected by ``root_edges``, which holds pairs of roots."""
    if root_edges.isEmpty():
        return assigned_nodes
    root_mapping = compact_partitions(
        connected_components(root_edges.distinct()).toDF("root", "joint_root")
    )
    with_new_roots = join_lookup(
        assigned_nodes, root_mapping, ["root"], "left", ["node"]
    )
    return with_new_roots.withColumn("root", F.coalesce("joint_root", "root")).drop(
        "joint_root"
    )


def _count_graph_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, links) for the undirected subgraph on ``nodes``, weighting each neighbour by its row count."""
    links = links.join(nodes, "node", "left_semi")
    copies = nodes.select(F.col("node").alias("other"), "copies")
    undirected_links = (
        links.select("node", "other").union(links.select("other", "node")).distinct()
    )
    weighted_links = join_lookup(
        undirected_links, copies, ["other"], "inner", ["node"], keys_from=links
    )
    return (
        weighted_links.groupBy("node")
        .agg(F.sum("copies").alias("links"))
        .join(nodes, "node", "left_semi")
    )


def _count_saturated_links(assigned_nodes: DataFrame, threshold: float) -> DataFrame:
    """Count exactly all links with a saturated endpoint. Returns (crowd, root, node, saturated, links).

    The saturated nodes of one component form a cluster (``crowd``). Members within half the threshold angle of its
    densest node form the ``core``. The triangle inequality guarantees that these are all linked to each other, so a
    tight cluster takes linear time. The remaining members (``rim``) and all other nodes within the cluster's search
    radius (``outskirts``) are compared with the cluster tile by tile.
    The count covers all links for a cluster member, but only links into the cluster for an outside node.
    """
    assigned_nodes = assigned_nodes.withColumn(
        "saturated", F.col("density").isNotNull()
    )
    saturated_nodes = assigned_nodes.filter("saturated")
    node_cols = ["root", "node", "saturated", "vector", "copies"]
    centres = compact_partitions(
        saturated_nodes.groupBy("root").agg(
            F.max_by("vector", F.struct("density", "node")).alias("centre")
        )
    )
    cosine = F.arrow_udf(_compute_cosine_similarities, "double")(
        "vector", "centre"
    ).alias("cosine")
    members = compact_partitions(
        join_lookup(saturated_nodes, centres, ["root"], "inner", ["node"]).select(
            "block", *node_cols, cosine
        )
    )

    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    search_radii = members.groupBy("block", "root").agg(
        (radius + math.acos(threshold) + ANGLE_MARGIN).alias("reach")
    )
    clusters = compact_partitions(
        search_radii.join(centres, "root").withColumnRenamed("centre", "vector")
    )
    candidates = _find_cluster_candidates(
        assigned_nodes.select("block", *node_cols), clusters
    ).withColumn("part", F.lit("outskirts"))
    region = F.when(
        F.col("cosine") > math.sqrt((1 + threshold) / 2) + 1e-12, "core"
    ).otherwise("rim")
    region_nodes = compact_partitions(
        members.select(
            F.col("root").alias("crowd"), *node_cols, region.alias("part")
        ).unionByName(candidates)
    )

    def count_tiles(region_name: str) -> Column:
        return F.ceil(F.count_if(F.col("part") == region_name) / TILE).alias(
            region_name
        )

    is_core = F.col("part") == "core"
    is_candidate = F.col("part") == "outskirts"
    core_rows = F.sum(F.when(is_core, F.col("copies"))).alias("core_rows")
    tile_counts = compact_partitions(
        region_nodes.groupBy("crowd").agg(
            count_tiles("core"), count_tiles("rim"), count_tiles("outskirts"), core_rows
        )
    )
    with_tile_counts = join_lookup(
        region_nodes, tile_counts, ["crowd"], "inner", ["node"]
    )
    core_tiles = F.col("core")
    rim_tiles = F.col("rim")
    candidate_tiles = F.col("outskirts")
    tile = (
        F.when(is_core, F.pmod("node", core_tiles))
        .when(is_candidate, core_tiles + rim_tiles + F.pmod("node", candidate_tiles))
        .otherwise(core_tiles + F.pmod("node", rim_tiles))
    )
    start_tile = F.when(is_core, core_tiles).otherwise(0)
    end_tile = (
        core_tiles + rim_tiles + F.when(is_candidate, 0).otherwise(candidate_tiles)
    )
    other_tile = F.explode(F.sequence(start_tile, end_tile - 1)).alias("partner")
    replicated = with_tile_counts.filter(start_tile < end_tile).select(
        "*", tile.alias("tile"), other_tile
    )
    tile_pair_key = F.xxhash64(
        "crowd", F.least("tile", "partner"), F.greatest("tile", "partner")
    ).alias("meeting")
    keyed_df = replicated.select(tile_pair_key, "tile", "partner", "crowd", *node_cols)
    sorted_df = keyed_df.repartition("meeting").sortWithinPartitions("meeting", "tile")
    core_link_counts = with_tile_counts.filter(is_core).select(
        *COUNT_KEY, (F.col("core_rows") - F.col("copies")).alias("links")
    )
    tile_link_counts = sorted_df.mapInArrow(
        partial(_count_links_by_tile, threshold), core_link_counts.schema
    )
    return (
        tile_link_counts.union(core_link_counts)
        .filter("links > 0")
        .groupBy(*COUNT_KEY)
        .agg(F.sum("links").alias("links"))
    )


def _find_cluster_candidates(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair each node with every cluster in its block, except its own, whose search radius (``reach``) covers it.

    By the triangle inequality, a node further from the centre than the cluster radius plus the threshold angle has no
    link into the cluster. Nodes and centres are both split into tiles, so neither side has to fit into one task.
    """
    is_centre = F.col("reach").isNotNull()
    node_schema = nodes.drop("block").schema
    combined = nodes.unionByName(clusters, allowMissingColumns=True)
    tile_counts = combined.groupBy("block").agg(
        F.ceil(F.count_if(is_centre) / REACH_TILE).alias("centre_tiles"),
        F.ceil(F.count_if(~is_centre) / REACH_TILE).alias("node_tiles"),
    )
    with_tile_counts = join_lookup(
        combined,
        compact_partitions(tile_counts.filter("centre_tiles > 0")),
        ["block"],
        "inner",
        ["root", "node"],
    )
    replica_count = F.when(is_centre, F.col("node_tiles")).otherwise(
        F.col("centre_tiles")
    )
    replicated = with_tile_counts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), replica_count - 1))
    )
    centre_pair_key = F.xxhash64("block", F.pmod("root", "centre_tiles"), "partner")
    node_pair_key = F.xxhash64("block", "partner", F.pmod("node", "node_tiles"))
    keyed_df = replicated.select(
        F.when(is_centre, centre_pair_key).otherwise(node_pair_key).alias("meeting"),
        "reach",
        *node_schema.names,
    )
    sorted_df = keyed_df.repartition("meeting").sortWithinPartitions("meeting")
    candidates = sorted_df.mapInArrow(
        _filter_within_radius, f"{node_schema.toDDL()}, crowd long"
    )
    return candidates.filter("crowd != root OR NOT saturated")


def _filter_within_radius(batches: Batches) -> Batches:
    for table in rebatch_by_key(batches, "meeting", VECTORS_PER_BATCH):
        vectors = Vectors(table["vector"])
        payload = table.drop_columns(["meeting", "reach"]).combine_chunks()
        tile_pair_key, radius, root = columns(table, "meeting", "reach", "root")
        min_cosine = np.where(radius < np.pi, np.cos(radius), -np.inf)
        for group_start, size in zip(*find_runs(tile_pair_key)):
            rows = np.arange(group_start, group_start + size)
            nodes = rows[np.isnan(radius[rows])]
            centres = rows[~np.isnan(radius[rows])]
            if len(nodes) and len(centres):
                node_idx, centre_idx = np.nonzero(
                    vectors.matrix(nodes) @ vectors.matrix(centres).T
                    >= min_cosine[centres]
                )
                for start in range(0, len(node_idx), VECTORS_PER_BATCH):
                    chunk = slice(start, start + VECTORS_PER_BATCH)
                    cluster_ids = pa.array(root[centres[centre_idx[chunk]]])
                    yield from payload.take(nodes[node_idx[chunk]]).append_column(
                        "crowd", cluster_ids
                    ).to_batches()


def _compute_cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(Vectors(left).cosines(Vectors(right)))


def _count_links_by_tile(threshold: float, batches: Batches) -> Batches:
    for table in rebatch_by_key(batches, "meeting", VECTORS_PER_BATCH):
        vectors = Vectors(table["vector"])
        tile_pair_key, tile, other_tile, copies = columns(
            table, "meeting", "tile", "partner", "copies"
        )
        rows_by_tile = {
            (tile_pair_key[start], tile[start]): np.arange(start, start + size)
            for start, size in zip(*find_runs(tile_pair_key, tile))
        }
        counts = np.zeros(table.num_rows, np.int64)
        for rows in rows_by_tile.values():
            if (
                other_rows := rows_by_tile.get(
                    (tile_pair_key[rows[0]], other_tile[rows[0]])
                )
            ) is not None:
                counts[rows] = count_links(
                    vectors.matrix(rows),
                    vectors.matrix(other_rows),
                    copies[other_rows],
                    threshold,
                )
        link_counts = pa.array(counts - copies * (tile == other_tile))
        yield from table.select(COUNT_KEY).append_column(
            "links", link_counts
        ).to_batches()
