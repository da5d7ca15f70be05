import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from branchvoice.llm import queries, simhash, tables
from branchvoice.llm.components import connected_components
from tests.compare import get_shuffled_columns
from tests.llm.corpus import (
    make_documents_df,
    min_component_ids,
    edge_case_documents,
    generate_text,
    read_records,
    make_document,
    find_component_roots,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(records):
    fingerprints = [reference_fingerprint(row["text"]) for row in records]
    ids = [row["doc_id"] for row in records]
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return Counter(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, find_component_roots(len(ids), edges)),
        )
    )


@pytest.fixture(scope="module")
def records():
    base_text = generate_text(7, 900)
    variants = [
        make_document(i, f"{base_text} {generate_text(i, i % 9)}") for i in range(60)
    ]
    return [
        *edge_case_documents(),
        *variants,
        *(make_document(100 + i, base_text.upper()) for i in range(50)),
    ]


def test_query_matches_brute_force(spark, medium_dir):
    rows = queries.group_similar_texts(spark, medium_dir).collect()
    assert all(
        len(row.fingerprint) == 16 and row.fingerprint == row.fingerprint.lower()
        for row in rows
    )
    groups = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows
    )
    assert groups == reference_groups(read_records(medium_dir))


def test_edge_cases_match_brute_force(spark, records):
    rows = simhash.near_duplicates(
        with_conflicting_columns(make_documents_df(spark, records))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == reference_groups(records)


def test_dedup_keeps_one_document_per_group(spark, records):
    docs = with_conflicting_columns(make_documents_df(spark, records))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in reference_groups(records)
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ) == Counter(representatives)


def test_dedup_shuffles_text_once(spark, small_dir, setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        deduped_df = simhash.drop_near_duplicates(
            tables.read(spark, small_dir, "documents")
        )
        shuffled_columns = get_shuffled_columns(
            deduped_df._jdf.queryExecution().executedPlan()
        )
    assert (
        sum("document" in columns or "text" in columns for columns in shuffled_columns)
        == 1
    )


@pytest.mark.parametrize(
    "distance, segments, max_cell",
    [(2, 2, None), (2, 2, 3), (3, 2, 3), (5, 3, None), (1, 4, 2)],
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments, max_cell):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_positions = [*range(0, 64, 7), 31, 32]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for centre in centres * 80
    }
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    pairs = simhash.find_similar_pairs(
        spark.createDataFrame(table), distance, segments, max_cell
    ).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == expected


def test_connected_components_of_path_and_star_graphs_across_partitions(spark, setting):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (7, 7),
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        edges_df = spark.createDataFrame(
            pa.table(list(zip(*edges)), ["a", "b"])
        ).repartition(8)
        actual = connected_components(edges_df).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(find_component_roots(600, edges))
        if node != root
    ]


def test_empty_table(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).count() == 0
