"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash signature. A tree node contains the sets that match on the signature tokens
sampled along its path. Small nodes are compared pairwise and oversized nodes are split on additional tokens, so the
work adapts to token frequency. Enough independent trees are built to meet the recall target.

Splitting cannot separate near-duplicates, so the members of an oversized node are first compared with one member,
the pivot. Those that match it are marked ``settled``; only unsettled members count towards the node's size.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from terracelake.llm.tiling import (
    UnionFind,
    replicate_to_tiles,
    find_edges_within_tiles,
)
from terracelake.llm.words import mix_hashes
from terracelake.scratch import materialize, materialize_with_size

NUM_PERMUTATIONS = 128
_TOKEN = np.dtype("<u2")
_MAX_STEP = 8


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the low 16 bits of each set's ``NUM_PERMUTATIONS`` MinHash values, or all zeros for an empty set."""
    multipliers = mix_hashes(
        mix_hashes(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
    ).astype(np.uint32) | np.uint32(1)
    hashes = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), _TOKEN)
    for slot, multiplier in enumerate(multipliers):
        signatures[non_empty, slot] = np.minimum.reduceat(
            hashes * multiplier, offsets[non_empty]
        )
    return pa.array([row.tobytes() for row in signatures], pa.binary())


@dataclass(frozen=True)
class ChosenPathSearch:
    """Similarity search that finds pairs at Jaccard similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. A node with at most ``leaf_size`` unsettled members is a leaf. Nodes
    that are still oversized at ``max_depth`` are also compared pairwise, in blocks of ``leaf_size``.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 256
    max_depth: int = 6

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.leaf_size, self.max_depth) > 0
        ):
            raise ValueError(
                "threshold must lie in [0.2, 1], recall in (0, 1), and sizes must be positive"
            )

    @property
    def step(self) -> int:
        """Number of tokens per split, chosen so that a pair at the threshold collides about half the time."""
        return min(
            range(1, _MAX_STEP + 1),
            key=lambda n_tokens: abs(self.threshold**n_tokens - 0.5),
        )

    @property
    def ways(self) -> int:
        """Branching factor, chosen so that a pair at the threshold is expected to collide in two branches."""
        return math.ceil(2 / self.threshold**self.step)

    @cached_property
    def min_equal(self) -> int:
        """Minimum matching tokens for a candidate pair. This cutoff uses up to 10% of the false negative budget."""
        return int(np.searchsorted(np.cumsum(self._agreement), (1 - self.recall) / 10))

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees that meets the recall target even if every node containing a pair is oversized."""
        collision_prob = (
            np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        ) ** self.step
        miss_prob = 1 - collision_prob
        for _ in range(self.max_depth - 1):
            miss_prob = 1 - collision_prob + collision_prob * miss_prob**self.ways
        miss_prob[: self.min_equal] = 1
        return next(
            n_trees
            for n_trees in count(1)
            if self._agreement @ miss_prob**n_trees <= 1 - self.recall
        )

    @cached_property
    def _agreement(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n)
                * p**n
                * (1 - p) ** (NUM_PERMUTATIONS - n)
                for n in range(NUM_PERMUTATIONS + 1)
            ]
        )

    def candidate_links(self, signatures_df: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting the candidate pairs in materialized (``id``, ``signature``) rows."""
        tile_dfs, settled_dfs = [], []
        paths_df = self._branch(signatures_df.withColumn("group", lit(0)), self.trees)
        for depth in range(1, self.max_depth + 1):
            pivot = min_by("id", xxhash64("group", "id")).alias("pivot")
            node_sizes_df = paths_df.groupBy("group").agg(
                F.count("*").alias("size"), pivot
            )
            nodes = materialize_with_size(node_sizes_df.filter("size > 1"), "nodes")
            members_df = materialize(
                paths_df.join(nodes.for_join(), "group"), "members"
            )
            is_small = col("size") <= self.leaf_size
            tile_dfs.append(
                members_df.filter(is_small).selectExpr(
                    "group AS tile", "id", "false AS settled"
                )
            )
            if nodes.rows.filter(~is_small).isEmpty():
                break
            oversized_df, max_open_blocks = self._settle(
                members_df.filter(~is_small), signatures_df
            )
            settled_dfs.append(oversized_df.filter("settled").select("id", "pivot"))
            is_leaf = (col("open_blocks") <= self.ways) | lit(depth == self.max_depth)
            tile_dfs.append(
                replicate_to_tiles(oversized_df.filter(is_leaf)).select(
                    "tile", "id", "settled"
                )
            )
            if max_open_blocks <= self.ways:
                break
            paths_df = self._branch(oversized_df.filter(~is_leaf), self.ways)
        edges_df = find_edges_within_tiles(
            reduce(DataFrame.union, tile_dfs).join(signatures_df, "id"), self._compare
        )
        return (
            edges_df.union(_build_pivot_edges(reduce(DataFrame.union, settled_dfs)))
            if settled_dfs
            else edges_df
        )

    def _branch(self, members_df: DataFrame, n_branches: int) -> DataFrame:
        """Assign each member to ``n_branches`` child nodes, sampling signature slots by node and branch hash."""
        slots = (
            pmod(xxhash64("group", "way", lit(i)), lit(NUM_PERMUTATIONS))
            for i in range(self.step)
        )
        child_key = xxhash64(
            "group",
            "way",
            *(_get_signature_token("signature", slot.cast("int")) for slot in slots),
        )
        branched_df = members_df.withColumn(
            "way", explode(sequence(lit(1), lit(n_branches)))
        )
        return branched_df.select(child_key.alias("group"), "id")

    def _settle(
        self, members_df: DataFrame, signatures_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Flag members that match their pivot and add per-node block counts; also return the max ``open_blocks``."""
        pivots_df = signatures_df.selectExpr("id AS pivot", "signature AS model").join(
            members_df, "pivot", "left_semi"
        )
        paired_df = members_df.join(signatures_df, "id").join(
            materialize_with_size(pivots_df, "pivots").for_join(), "pivot"
        )
        slots = sequence(lit(0), lit(NUM_PERMUTATIONS - 1))
        n_matches = size(
            F.filter(
                slots,
                lambda slot: _get_signature_token("signature", slot)
                == _get_signature_token("model", slot),
            )
        )
        is_settled = (n_matches >= self.min_equal).alias("settled")
        compared_df = materialize(
            paired_df.select("group", "id", "signature", "pivot", is_settled), "crowded"
        )
        block_counts_df = compared_df.groupBy("group").agg(
            ceil(count_if(~col("settled")) / self.leaf_size).alias("open_blocks"),
            ceil(count_if("settled") / self.leaf_size).alias("settled_blocks"),
        )
        block_counts = materialize_with_size(block_counts_df, "blocks")
        return (
            compared_df.join(block_counts.for_join(), "group"),
            block_counts.rows.agg(F.max("open_blocks")).first()[0],
        )

    def _compare(self, tiles: pa.RecordBatch, union_find: UnionFind) -> None:
        """Compare each unsettled row with every later row in its tile, vectorized across tiles."""
        signatures = np.frombuffer(
            b"".join(tiles["signature"].to_pylist()), _TOKEN
        ).reshape(-1, NUM_PERMUTATIONS)
        tile_keys = tiles["tile"].to_numpy()
        tile_ends = np.searchsorted(tile_keys, tile_keys, "right")
        rows = np.flatnonzero(~tiles["settled"].to_numpy(zero_copy_only=False))
        offset = 1
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            left = rows[union_find.apart(rows, rows + offset)]
            left = left[
                (signatures[left] == signatures[left + offset]).sum(axis=1)
                >= self.min_equal
            ]
            union_find.connect(left, left + offset)
            offset += 1


def _build_pivot_edges(settled_df: DataFrame) -> DataFrame:
    """Connect each member and its pivots to its smallest pivot, so that most edges are identical across members."""
    pivots_df = settled_df.groupBy("id").agg(collect_set("pivot").alias("pivots"))
    return pivots_df.selectExpr(
        "explode(array_append(pivots, id)) AS a", "array_min(pivots) AS b"
    )


def _get_signature_token(signature_col: str, slot: Column) -> Column:
    return substring(signature_col, slot * _TOKEN.itemsize + 1, _TOKEN.itemsize)
