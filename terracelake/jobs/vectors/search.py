"""Nearest neighbour search over the stored vectors using cosine similarity."""

from pyspark.sql import DataFrame, SparkSession

from terracelake.jobs import job
from terracelake.operators.neighbours import (
    find_approximate_neighbours,
    find_exact_neighbours,
    select_valid_vectors,
)
from terracelake.sources.inputs import read_input


@job
def vector_topk(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each valid vector."""
    return find_exact_neighbours(_read_vectors(spark, source_dir), k).withColumnRenamed(
        "id", "vec_id"
    )


@job
def approx_vector_topk(
    spark: SparkSession,
    source_dir: str,
    k: int = 5,
    max_loss: float = 0.025,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each valid vector, for datasets too large to compare all pairs.

    ``max_loss`` is the maximum drop in mean similarity compared with exact search, and ``min_recall`` is the minimum
    fraction of exact neighbours that must be found. Both apply across all vectors, not per vector.
    """
    neighbours = find_approximate_neighbours(
        _read_vectors(spark, source_dir), k, max_loss, min_recall
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def _read_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return select_valid_vectors(
        read_input(spark, source_dir, "embeddings"), "vec_id", "embedding"
    )
