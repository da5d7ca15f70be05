"""Per-partition steps of NN-descent: comparing small groups of vectors and merging neighbour lists.

A graph is a table of (node, other, cosine). Rows with a cosine are the entries of ``node``'s neighbour list. A *link*
is a pair whose cosine reaches the threshold. Rows with a null cosine are *bridges*: a spanning forest of all links
found so far, including those that did not fit in any list.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from branchvoice.llm.arrays import (
    columns,
    positions_within_runs,
    find_runs,
    rebatch_by_key,
)
from branchvoice.llm.components import compute_star_edges

Batches = Iterator[pa.RecordBatch]

GRAPH_SCHEMA = "node long, other long, cosine double"
CODE_BITS = 64
WINDOW_SIZE = 192
VECTORS_PER_BATCH = 1 << 13
ENTRIES_PER_BATCH = 1 << 18


class Vectors:
    """A column of L2-normalized vectors in double precision. Dimensions may differ between blocks."""

    def __init__(self, vectors: pa.ListArray | pa.ChunkedArray):
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        self._sizes = vectors.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        values = vectors.flatten().to_numpy().astype(np.float64)
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self._starts), self._sizes
        )
        self._values = values / np.repeat(
            np.sqrt(np.add.reduceat(values * values, self._starts)), self._sizes
        )

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        return self._values[self._starts[rows, None] + np.arange(self._sizes[rows[0]])]

    def cosines(self, other: "Vectors") -> np.ndarray:
        return np.add.reduceat(self._values * other._values, self._starts)


@dataclass(frozen=True)
class NeighbourListConfig:
    """A neighbour list holds ``size`` entries. Its capacity doubles while all entries are links, up to ``max_size``."""

    threshold: float
    size: int
    max_size: int

    def compare_windows(self, batches: Batches) -> Batches:
        """Compare vectors within overlapping windows of each block. Rows must be sorted by their projection."""
        overlap = []
        for table in rebatch_by_key(batches, "node", VECTORS_PER_BATCH):
            table = pa.concat_tables([*overlap, table])
            windows = (
                np.arange(start, min(start + WINDOW_SIZE, run_start + length))
                for run_start, length in zip(
                    *find_runs(*columns(table, "tree", "block"))
                )
                for start in range(
                    run_start,
                    max(run_start + 1, run_start + length - WINDOW_SIZE // 2),
                    WINDOW_SIZE // 2,
                )
            )
            yield self._compare(table, windows)
            overlap = [table.slice(max(0, table.num_rows - WINDOW_SIZE // 2))]

    def compare_neighbours(self, batches: Batches) -> Batches:
        """Run the local join, comparing nodes that share a pivot.

        The pivot's forward neighbours come first and are compared with every chunk of its reverse neighbours.
        """
        for table in rebatch_by_key(batches, "group", VECTORS_PER_BATCH):
            group, is_reverse = columns(table, "group", "reverse")
            run_starts, lengths = find_runs(group)
            reverse_starts = (
                run_starts
                + lengths
                - np.add.reduceat(is_reverse, run_starts, dtype=np.int64)
            )
            groups = (
                np.array(
                    [
                        *range(run_start, reverse_start),
                        *range(start, min(start + WINDOW_SIZE, run_end)),
                    ]
                )
                for run_start, reverse_start, run_end in zip(
                    run_starts.tolist(),
                    reverse_starts.tolist(),
                    (run_starts + lengths).tolist(),
                )
                for start in range(
                    reverse_start, max(run_end, reverse_start + 1), WINDOW_SIZE
                )
            )
            yield self._compare(table, groups)

    def merge(self, batches: Batches) -> Batches:
        """Keep the nearest neighbours of each node, and reduce the bridges to a spanning forest."""
        for table in rebatch_by_key(batches, "node", ENTRIES_PER_BATCH):
            yield self._best(*columns(table, "node", "other", "cosine"))

    def _compare(self, table: pa.Table, groups: Iterable[np.ndarray]) -> pa.RecordBatch:
        vectors = Vectors(table["vector"])
        all_nodes = table["node"].to_numpy()
        edges = []
        for rows in groups:
            nodes, unique_indices = np.unique(all_nodes[rows], return_index=True)
            matrix = vectors.matrix(rows[unique_indices])
            cosines = matrix @ matrix.T
            np.fill_diagonal(cosines, -np.inf)
            is_linked = cosines >= self.threshold
            capacity = self.size
            if is_linked.any():
                leaves, roots = compute_star_edges(*np.nonzero(np.triu(is_linked)))
                edges.append(
                    (nodes[leaves], nodes[roots], np.full(len(leaves), np.nan))
                )
                capacity = self._room(is_linked.sum(axis=1))
            cutoffs = np.sort(cosines, axis=1)[
                np.arange(len(nodes)), np.maximum(len(nodes) - capacity, 0)
            ]
            src, dst = np.nonzero((cosines >= cutoffs[:, None]) & np.isfinite(cosines))
            edges.append((nodes[src], nodes[dst], cosines[src, dst]))
        return self._best(*map(np.concatenate, zip(*edges)))

    def _best(
        self, node: np.ndarray, other: np.ndarray, cosine: np.ndarray
    ) -> pa.RecordBatch:
        is_bridge = np.isnan(cosine)
        leaves, roots = compute_star_edges(node[is_bridge], other[is_bridge])
        rows = np.flatnonzero(~is_bridge)
        rows = rows[np.lexsort([other[rows], node[rows]])]
        rows = rows[find_runs(node[rows], other[rows])[0]]
        rows = rows[np.lexsort([-cosine[rows], node[rows]])]
        run_starts, lengths = find_runs(node[rows])
        link_counts = np.add.reduceat(
            cosine[rows] >= self.threshold, run_starts, dtype=np.int64
        )
        rows = rows[
            positions_within_runs(lengths) < np.repeat(self._room(link_counts), lengths)
        ]
        cosines = pa.concat_arrays(
            [pa.array(cosine[rows]), pa.nulls(len(leaves), pa.float64())]
        )
        endpoints = [np.append(node[rows], leaves), np.append(other[rows], roots)]
        return pa.record_batch([*endpoints, cosines], ["node", "other", "cosine"])

    def _room(self, link_counts: np.ndarray) -> np.ndarray:
        _, doublings = np.frexp(link_counts // self.size)
        return np.minimum(self.size << doublings.astype(np.int64), self.max_size)


def project(trees: range, seed: int, batches: Batches) -> Batches:
    """Yield each row once per tree, with a bit code for which side of each of the tree's random hyperplanes it is on."""
    for batch in batches:
        vectors = Vectors(batch["vector"])
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == dimension)
            subset = batch.take(rows)
            matrix = vectors.matrix(rows)
            for tree in trees:
                hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
                    (dimension, CODE_BITS)
                )
                codes = (
                    np.packbits(matrix @ hyperplanes > 0).view(">i8").astype(np.int64)
                )
                yield subset.append_column(
                    "tree", pa.repeat(tree, len(rows))
                ).append_column("code", pa.array(codes))


def count_links(
    queries: np.ndarray, targets: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """For each row of ``queries``, sum the weights of the ``targets`` whose similarity is at least ``threshold``.

    If ``weights`` has multiple columns, the result has one column of totals for each.
    """
    counts = np.zeros((len(queries), *weights.shape[1:]), np.int64)
    for start in range(0, len(targets), WINDOW_SIZE):
        counts += (
            queries @ targets[start : start + WINDOW_SIZE].T >= threshold
        ) @ weights[start : start + WINDOW_SIZE]
    return counts
