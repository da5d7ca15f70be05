import random

import pytest

from branchvoice.llm import components
from tests.llm.corpus import find_component_roots

NUM_NODES = 120


@pytest.fixture
def links(setting, monkeypatch):
    """Yield random edges, with limits lowered so that a task can hold only a few in memory at a time."""
    rng = random.Random(3)
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 16)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 8):
        yield [(rng.randrange(NUM_NODES), rng.randrange(NUM_NODES)) for _ in range(80)]


def test_components_exceeding_task_memory_limit_match_union_find(spark, links):
    actual = components.connected_components(
        spark.createDataFrame(links, components.STARS)
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(NUM_NODES, links))
        if node != root
    ]
    assert sorted(actual.collect()) == expected


def test_partition_contraction_is_independent_of_edge_order(spark, links):
    def contract(edges):
        return sorted(
            components.contract_partitions(
                spark.createDataFrame(edges, components.STARS).coalesce(1)
            ).collect()
        )

    assert contract(links) == contract(random.Random(4).sample(links, len(links)))
