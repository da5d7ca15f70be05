"""Entity resolution: group the URLs that refer to the same physical branch."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.text import strip_space
from branchvoice.operators.partitioning import join_lookup
from branchvoice.operators.rows import top_n_per_key
from branchvoice.sources import scratch

# A phone or address shared by more URLs than this is a call centre or shopping centre, and is not used for matching.
MAX_URLS_PER_CONTACT = 5


def link_urls(
    places: DataFrame, max_urls_per_contact: int = MAX_URLS_PER_CONTACT
) -> DataFrame:
    """Return each looked-up ``url`` with its group's minimum URL and size. Links are transitive."""
    valid_places = places.filter(F.col("url").isNotNull())
    components = connected_components(
        build_shared_contact_edges(valid_places, max_urls_per_contact)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_url"), F.count("*").alias("group_size")
    )
    linked = join_lookup(
        components, groups, ["component"], "inner", ["node"]
    ).withColumnRenamed("node", "url")
    urls = (
        valid_places.select("url")
        .distinct()
        .join(linked, "url", "left")
        .fillna({"group_size": 1})
    )
    return urls.select(
        "url", F.coalesce("group_url", "url").alias("group_url"), "group_size"
    )


def build_shared_contact_edges(
    places: DataFrame, max_urls_per_contact: int
) -> DataFrame:
    """Build edges (``a``, ``b``) from the minimum URL with a given phone or address to each other URL sharing it."""
    contacts = F.create_map(
        F.lit("phone"),
        F.regexp_replace("phone", "[^0-9]+", ""),
        F.lit("address"),
        strip_space(F.lower("address")),
    )
    url_contacts = (
        places.select("url", F.explode(contacts).alias("kind", "value"))
        .filter(F.col("value") != "")
        .distinct()
    )
    # One URL over the limit is enough to detect an overly common value, so cap the list there.
    capped = top_n_per_key(
        url_contacts, ["kind", "value"], ["url"], max_urls_per_contact + 1
    )
    urls_by_contact = capped.groupBy("kind", "value").agg(
        F.sort_array(F.collect_list("url")).alias("urls")
    )
    other_url = F.explode(F.slice("urls", 2, max_urls_per_contact)).alias("b")
    return urls_by_contact.filter(F.size("urls") <= max_urls_per_contact).select(
        F.col("urls")[0].alias("a"), other_url
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks any graph
    by a constant factor in expectation, so a chain of n nodes takes about log n iterations. The mappings are then
    composed from the last iteration back to the first.
    """
    merge_mappings = []
    for iteration in count():
        edges = scratch.stored(edges)
        if merge_mappings and edges.isEmpty():
            break
        merge_mappings.append(scratch.stored(_select_merge_targets(edges, iteration)))
        edges = _contract_edges(edges, merge_mappings[-1])

    components = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        next_mapping = components.toDF("component", "merged_into")
        joined = join_lookup(mapping, next_mapping, ["component"], "left", ["node"])
        components = scratch.stored(
            joined.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("hash"), F.col(name).alias("node")
        )
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabelled = join_lookup(
        edges, merge_targets.toDF("a", "new_a"), ["a"], "inner", ["b"]
    )
    relabelled = join_lookup(
        relabelled,
        merge_targets.toDF("b", "new_b"),
        ["b"],
        "inner",
        ["a"],
        keys_from=edges,
    )
    without_self_loops = relabelled.filter(F.col("new_a") != F.col("new_b"))
    return without_self_loops.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
