"""Exact and approximate nearest neighbour search by cosine similarity.

Vectors are never cross joined. Queries and candidates are hashed into blocks of bounded size, and each task
multiplies a query block by a candidate block and emits only the top k candidates per query.
Both searches expect the ``id`` and ``vector`` columns returned by ``select_valid_vectors``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from terracelake.operators.dedup import first_per_key
from terracelake.operators.joins import with_group_aggregates
from terracelake.scratch import materialize, materialize_with_metrics

QUERY_BLOCK_SIZE = 8_192
CANDIDATE_BLOCK_SIZE = 16_384
MAX_PARTITIONS = 200_000
# The approximate search is calibrated on this many queries, each with k * CALIBRATION_DEPTH exact neighbours.
CALIBRATION_QUERIES = 256
CALIBRATION_DEPTH = 20
# Calibration uses a sample, so the measured recall must exceed the target by this many standard errors.
RECALL_MARGIN = 3

_CELL_KEYS = ["length", "cell"]
_MATCH_SCHEMA = "id bigint, neighbour_id bigint, similarity double"
_MATMUL_BLOCK_ROWS = 128
_SIMILARITY_DECIMALS = 13


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` for the rows whose vector is non-zero and contains only finite numbers."""
    max_abs = "greatest(abs(array_min(vector)), abs(array_max(vector)))"
    vectors = rows.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    return vectors.filter(
        f"{max_abs} > 0 AND {max_abs} < double('inf') AND forall(vector, v -> v IS NOT NULL)"
    )


def find_exact_neighbours(
    vectors: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours of the same dimension. The cost is quadratic in the row count."""
    return _search_cells(
        _assign_single_cell(vectors),
        _assign_single_cell(_limit_duplicate_vectors(vectors, k)),
        k,
        query_block,
        candidate_block,
    )


def find_approximate_neighbours(
    vectors: DataFrame, k: int, max_loss: float, min_recall: float
) -> DataFrame:
    """Approximate ``find_exact_neighbours`` by probing only the cells nearest to each vector.

    Centroids are sampled from the vectors, so dense regions get more cells, and the cell count grows with the square
    root of the row count. The centroids stay in a DataFrame and are ranked with the same blocked search. The probe
    count is calibrated on sampled queries so that recall is at least ``min_recall`` and mean similarity is at most
    ``max_loss`` below that of the exact search. This may require probing every cell.
    """
    vectors_with_stats = with_group_aggregates(
        vectors.withColumn("length", size("vector")),
        ["length"],
        count("*").alias("rows"),
        F.min("id").alias("first"),
    )
    sampled = vectors_with_stats.filter(
        "id = first OR pmod(xxhash64('centre', id), rows) + 2 <= sqrt(rows) / 4"
    )
    deduplicated = first_per_key(sampled.select("id", "vector"), ["vector"], ["id"])
    centroids, metrics = materialize_with_metrics(
        deduplicated, "centres", cells=count("*")
    )

    def find_nearest_cells(queries: DataFrame, num_cells: int) -> DataFrame:
        nearest = _search_cells(
            _assign_single_cell(queries),
            _assign_single_cell(centroids),
            num_cells,
            others_only=False,
        )
        return nearest.selectExpr(
            "id", "neighbour_id AS cell", "neighbour_rank AS visit"
        )

    sample_queries = materialize(
        vectors.orderBy(xxhash64("id"), "id").limit(CALIBRATION_QUERIES), "trial"
    )
    depth = k * CALIBRATION_DEPTH
    ground_truth = materialize(
        _search_cells(
            _assign_single_cell(sample_queries),
            _assign_single_cell(_limit_duplicate_vectors(vectors, depth)),
            depth,
        ),
        "truth",
    )
    neighbours = vectors.join(
        broadcast(ground_truth.selectExpr("neighbour_id AS id")), "id", "left_semi"
    )
    neighbour_cells = find_nearest_cells(neighbours, 1).selectExpr(
        "id AS neighbour_id", "cell"
    )
    calibration_data = ground_truth.join(neighbour_cells, "neighbour_id").join(
        find_nearest_cells(sample_queries, metrics.get("cells") or 1), ["id", "cell"]
    )
    num_probes = _calibrate_probe_count(
        calibration_data.toArrow(), k, max_loss, min_recall
    )
    probed_cells = materialize(find_nearest_cells(vectors, num_probes), "visits")
    queries = _assign_cells(vectors.join(probed_cells, "id"), col("cell"))
    return _search_cells(
        queries,
        _assign_cells(
            _limit_duplicate_vectors(vectors, k).join(
                probed_cells.filter("visit = 1"), "id"
            ),
            col("cell"),
        ),
        k,
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Cap the cost of duplicate vectors by keeping the k + 1 smallest ids, the only ones that can rank in the top k."""
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector"), F.hash("vector")).orderBy("id")
    )
    return (
        vectors.withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def _assign_cells(vectors: DataFrame, cell: Column) -> DataFrame:
    return vectors.select(
        "id", "vector", size("vector").alias("length"), cell.alias("cell")
    )


def _assign_single_cell(vectors: DataFrame) -> DataFrame:
    return _assign_cells(vectors, lit(0))


def _calibrate_probe_count(
    calibration_data: pa.Table, k: int, max_loss: float, min_recall: float
) -> int:
    """Return the fewest probes that fill every sample query's top k and satisfy ``min_recall`` and ``max_loss``.

    ``calibration_data`` holds the true neighbours and runners-up, with the probe that would find each in ``visit``.
    A small loss does not imply high recall, since the runners-up may be almost as similar as the true neighbours.
    """
    ranked = calibration_data.sort_by(
        [("id", "ascending"), ("neighbour_rank", "ascending")]
    )
    query_ids, similarity, probe_rank = (
        ranked[name].to_numpy() for name in ("id", "similarity", "visit")
    )
    is_top_k = ranked["neighbour_rank"].to_numpy() <= k
    _, query_idx, expected_counts = np.unique(
        query_ids[is_top_k], return_inverse=True, return_counts=True
    )

    def compute_recall_lower_bound(num_probes: int) -> float:
        """Bound recall using the error across queries, as a query's neighbours tend to be found or missed together."""
        hits = np.bincount(query_idx, probe_rank[is_top_k] <= num_probes)
        recall = hits.sum() / expected_counts.sum()
        return (
            recall
            - RECALL_MARGIN
            * np.linalg.norm(hits - recall * expected_counts)
            / expected_counts.sum()
        )

    def get_top_k_scores(num_probes: int) -> np.ndarray:
        matched_query_ids = query_ids[probe_rank <= num_probes]
        return similarity[probe_rank <= num_probes][
            np.arange(len(matched_query_ids))
            - np.searchsorted(matched_query_ids, matched_query_ids)
            < k
        ]

    max_probes = int(probe_rank.max(initial=2))
    exact_scores = get_top_k_scores(max_probes)
    for num_probes in np.unique(probe_rank.clip(2)).tolist():
        within_tolerance = (
            len(scores := get_top_k_scores(num_probes)) == len(exact_scores)
            and exact_scores.mean() - scores.mean() <= max_loss
        )
        if within_tolerance and compute_recall_lower_bound(num_probes) >= min_recall:
            return num_probes
    return max_probes


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
    others_only: bool = True,
) -> DataFrame:
    """Rank the top ``k`` candidates across each query's cells, excluding self-matches by default."""
    combined = queries.withColumn("is_query", lit(True)).union(
        candidates.withColumn("is_query", lit(False))
    )
    cells = combined.groupBy(*_CELL_KEYS).agg(
        expr(f"ceil(count_if(is_query) / {query_block}) AS query_blocks"),
        expr(f"ceil(count_if(NOT is_query) / {candidate_block}) AS candidate_blocks"),
    )
    num_block_pairs = col("query_blocks") * col("candidate_blocks")
    block_counts, metrics = materialize_with_metrics(
        cells.filter(num_block_pairs > 0), "cells", products=F.sum(num_block_pairs)
    )
    block_id_expr = "pmod(xxhash64(id), IF(is_query, query_blocks, candidate_blocks))"
    replicated = (
        combined.join(block_counts, _CELL_KEYS)
        .selectExpr(
            "*",
            "explode(sequence(0L, IF(is_query, candidate_blocks, query_blocks) - 1)) AS other_block",
        )
        .selectExpr(
            *_CELL_KEYS,
            f"IF(is_query, {block_id_expr}, other_block) AS query_block",
            f"IF(is_query, other_block, {block_id_expr}) AS candidate_block",
            "is_query",
            "id",
            "vector",
        )
    )
    # Block pairs are compute-heavy for their size in bytes, so request one partition per pair to prevent coalescing.
    block_pair_keys = [*_CELL_KEYS, "query_block", "candidate_block"]
    block_pairs = replicated.repartition(
        min(metrics["products"] or 1, MAX_PARTITIONS), *block_pair_keys
    ).groupBy(*block_pair_keys)
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour_id")
    )
    matches = block_pairs.applyInArrow(
        lambda rows: _top_k_in_block(rows, k, others_only), _MATCH_SCHEMA
    )
    ranked = matches.withColumn("neighbour_rank", rank)
    return ranked.filter(col("neighbour_rank") <= k).select(
        "id", "neighbour_rank", "neighbour_id", "similarity"
    )


def _top_k_in_block(rows: pa.Table, k: int, others_only: bool) -> pa.Table:
    ids = rows["id"].to_numpy()
    unit_vectors = _to_normalized_matrix(rows["vector"])
    is_query = rows["is_query"].to_numpy()
    query_idx = np.flatnonzero(is_query)
    candidate_idx = np.flatnonzero(~is_query)
    find_top_k = partial(
        _top_k_for_queries,
        ids[candidate_idx],
        unit_vectors[candidate_idx],
        unit_vectors[candidate_idx].astype(np.float32),
        k,
    )
    chunks = np.array_split(query_idx, len(query_idx) // _MATMUL_BLOCK_ROWS + 1)
    columns = zip(
        *(find_top_k(ids[chunk], unit_vectors[chunk], others_only) for chunk in chunks)
    )
    return pa.table(
        [np.concatenate(column) for column in columns],
        ["id", "neighbour_id", "similarity"],
    )


def _shortlist_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices covering each query's top k + 1, allowing for floating-point error."""
    scores = queries @ candidates.T
    threshold = np.full((len(queries), 1), -np.inf)
    if len(candidates) > k + 1:
        # With disjoint segments, at least k + 1 scores are at or above the (k + 1)th highest segment maximum.
        segment_starts = np.unique(
            np.linspace(0, len(candidates) - 1, 4 * (k + 1)).astype(int)
        )
        threshold = np.sort(
            np.maximum.reduceat(scores, segment_starts, axis=1), axis=1
        )[:, [-k - 1]]
    tolerance = (
        2 * (queries.shape[1] + 2) * np.finfo(scores.dtype).eps
        + 10.0**-_SIMILARITY_DECIMALS
    )
    return np.divmod(
        np.flatnonzero(scores >= threshold - tolerance), max(len(candidates), 1)
    )


def _top_k_for_queries(
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    rough_candidates: np.ndarray,
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    others_only: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist in float32, or float64 if too many candidates remain, then rescore so equal vectors tie exactly."""
    query_idx, candidate_idx = _shortlist_candidates(
        queries.astype(np.float32), rough_candidates, k
    )
    if len(query_idx) > 10 * (k + 1) * len(queries):
        query_idx, candidate_idx = _shortlist_candidates(queries, candidates, k)
    if others_only:
        is_not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
    similarity = np.empty(len(query_idx))
    for start in range(0, len(query_idx), CANDIDATE_BLOCK_SIZE):
        chunk = slice(start, start + CANDIDATE_BLOCK_SIZE)
        similarity[chunk] = (
            queries[query_idx[chunk]] * candidates[candidate_idx[chunk]]
        ).sum(axis=1).round(_SIMILARITY_DECIMALS) + 0.0
    order = np.lexsort((candidate_ids[candidate_idx], -similarity, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return (
        query_ids[query_idx[order]],
        candidate_ids[candidate_idx[order]],
        similarity[order],
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with one L2-normalized row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
