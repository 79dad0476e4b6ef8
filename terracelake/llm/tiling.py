"""Pairwise comparison within arbitrarily large groups, in bounded-size tasks and without materializing pairs as rows.

Only connectivity matters, so ``settled`` members (already known to be connected) need no comparison with each other.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, xxhash64

from terracelake.llm.batches import align_batches_to_groups


class UnionFind:
    """Union-find over the ids of a batch, which reduces any number of edges to at most one per id."""

    def __init__(self, ids: pa.Array) -> None:
        self._ids, self._nodes = np.unique(ids.to_numpy(), return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row index pairs that are in different components."""
        return self._roots[self._nodes[left]] != self._roots[self._nodes[right]]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of row indices."""
        while (is_disconnected := self.apart(left, right)).any():
            left = left[is_disconnected]
            right = right[is_disconnected]
            endpoint_roots = (
                self._roots[self._nodes[left]],
                self._roots[self._nodes[right]],
            )
            np.minimum.at(
                self._roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (self._roots[self._roots] != self._roots).any():
                self._roots = self._roots[self._roots]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root id to the smallest id in its component."""
        is_non_root = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            [self._ids[is_non_root], self._ids[self._roots[is_non_root]]], ["a", "b"]
        )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (block pair) that includes its block, unless both blocks are settled.

    ``members`` must have ``id``, ``group``, ``settled`` and the per-group counts ``open_blocks`` and ``settled_blocks``.
    """
    own_block = "IF(settled, open_blocks + pmod(xxhash64(id), greatest(settled_blocks, 1)), pmod(xxhash64(id), open_blocks))"
    paired_blocks = (
        "explode(sequence(0L, open_blocks + IF(settled, 0, settled_blocks) - 1))"
    )
    replicated = members.filter("open_blocks > 0").selectExpr(
        "*", f"{own_block} AS own", f"{paired_blocks} AS other"
    )
    return replicated.withColumn(
        "tile", xxhash64("group", least("own", "other"), greatest("own", "other"))
    )


def find_edges_within_tiles(
    rows: DataFrame, compare: Callable[[pa.RecordBatch, UnionFind], None]
) -> DataFrame:
    """Return the edges (``a``, ``b``) between the ids that ``compare`` connects.

    ``compare`` receives complete tiles, each sorted with its ``settled`` rows last.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, "tile"):
            forest = UnionFind(tiles["id"])
            compare(tiles, forest)
            yield forest.links()

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "settled")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )
