from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from branchvoice.llm import embeddings, queries
from branchvoice.llm.neighbour_lists import NeighbourListConfig
from tests.llm.corpus import (
    min_component_ids,
    read_records,
    find_component_roots,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)


def reference_dedup(rows):
    blocks, edges = {}, []
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            blocks.setdefault((label, len(values)), {})[i] = values / np.linalg.norm(
                values
            )
    for block in blocks.values():
        indices, unit_vectors = list(block), np.array(list(block.values()))
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.98)
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = Counter(src for src, _ in edges)
    component_ids = min_component_ids(ids, find_component_roots(len(rows), edges))
    return Counter(
        (
            vec_id,
            degrees[i],
            component_ids[i],
            vec_id is not None and vec_id == component_ids[i],
        )
        for i, vec_id in enumerate(ids)
    )


def make_cluster(rng, centre, count, noise):
    return (centre + noise * rng.standard_normal((count, len(centre)))).tolist()


def test_pairs_chains_dense_clusters_and_edge_cases_match_brute_force(spark, setting):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((900, 32))
    vectors = centres.tolist()
    for centre in centres[:80]:
        vectors += make_cluster(rng, centre, 1, 0.17)
    vectors += [
        ([np.cos(angle), np.sin(angle)] @ centres[100:102]).tolist()
        for angle in np.arange(0, 3, 0.1)
    ]
    vectors += make_cluster(rng, centres[102], 20, 0.1) + make_cluster(
        rng, centres[103], 700, 0.11
    )
    vectors += make_cluster(rng, centres[104], 250, 0.001) + make_cluster(
        rng, centres[104] + 0.15 * centres[105], 250, 0.001
    )
    vectors += [centres[103].tolist()] * 300 + [(3 * centres[106]).tolist()]
    base_vector = centres[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None, *base_vector[1:]],
        [float("nan"), *base_vector[1:]],
        [float("inf"), *base_vector[1:]],
        base_vector[:8],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(vectors + edge_cases)]
    rows += [
        (-1, base_vector, None),
        (-2, base_vector, None),
        (-3, base_vector, 2),
        (None, base_vector, 1),
        (None, base_vector, 3),
        rows[500],
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = embeddings.find_near_duplicates(
            with_conflicting_columns(table(spark, rows))
        ).collect()
    assert Counter(tuple(row[:4]) for row in actual) == reference_dedup(rows)
    assert actual[0].audited_recall >= 0.99


def test_dense_clusters_connected_by_one_edge_match_brute_force(spark, monkeypatch):
    rng, vectors = np.random.default_rng(3), []
    for plane in np.linalg.qr(rng.standard_normal((32, 32)))[0][:12].reshape(6, 2, 32):
        for angle, count in ((0, 400), (0.01, 1), (0.205, 1), (0.215, 400)):
            vectors += make_cluster(
                rng, [np.cos(angle), np.sin(angle)] @ plane, count, 1e-4
            )
    rows = [(i, vector, 0) for i, vector in enumerate(vectors + vectors[::100])]
    # Use a small tile size so that the cluster centres span several tiles.
    monkeypatch.setattr(embeddings, "REACH_TILE", 5, raising=False)
    actual = embeddings.find_near_duplicates(table(spark, rows)).collect()
    expected = reference_dedup(rows)
    assert (sum(row.kept for row in actual), sum(row.n_links for row in actual)) == (
        6,
        sum(row[1] for row in expected),
    )
    assert Counter(tuple(row[:4]) for row in actual) == expected
    assert actual[0].audited_recall == 1


def test_recall_audit_detects_missed_edges_beyond_max_list_size(spark):
    result_df = spark.createDataFrame(
        [(1, 40), (2, None), (3, 7)], "node long, links long"
    )
    ground_truth_df = spark.createDataFrame(
        [(1, 80), (2, 1)], "node long, due_rows long"
    )
    assert embeddings._evaluate_count_recall(result_df, ground_truth_df) == 0.25


def test_nn_descent_and_recall_audit_recover_from_poor_initialisation(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((3000, 16))
    vectors = centres.tolist() + [
        vector
        for centre in centres[:600]
        for vector in make_cluster(rng, centre, 1, 0.17)
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    expected_edge_count = sum(degree for _, degree, _, _ in reference_dedup(rows))

    def measure_recall(**overrides):
        result = embeddings.find_near_duplicates(
            table(spark, rows), descent=embeddings.NNDescentConfig(trees=1, **overrides)
        )
        return result.groupBy().sum("n_links").first()[0] / expected_edge_count

    with pytest.warns(UserWarning, match="recall"):
        initial_recall = measure_recall(max_steps=0)
    assert initial_recall + 0.1 < measure_recall(target_recall=0, max_steps=2)
    assert 0.98 <= measure_recall() <= 1


def test_neighbour_list_capacity_doubles_when_full():
    capacities = NeighbourListConfig(0.98, size=8, max_size=32)._room(
        np.array([0, 7, 8, 15, 16, 31, 32, 500])
    )
    assert capacities.tolist() == [8, 8, 16, 16, 32, 32, 32, 32]


def test_query_matches_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in read_records(small_dir, "embeddings")]
    actual = queries.group_similar_vectors(spark, small_dir).collect()
    assert Counter(tuple(row[:4]) for row in actual) == reference_dedup(rows)


def test_empty_table(spark):
    assert embeddings.find_near_duplicates(table(spark, [])).count() == 0
