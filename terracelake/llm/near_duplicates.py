"""Near-duplicate detection: connected components of the Jaccard similarity graph over word shingle sets.

1. Documents with identical sets are deduplicated first, so they need no further comparisons.
2. Chosen-path trees over MinHash signatures group the remaining documents into candidate clusters.
3. Within each cluster, edges are verified on the full sets. This step reads only the candidates' texts.

Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from terracelake.llm.batches import slice_by_key, split_batches, align_batches_to_groups
from terracelake.llm.chosen_path import ChosenPathSearch, compute_minhash_signatures
from terracelake.llm.tiling import (
    UnionFind,
    replicate_to_tiles,
    find_edges_within_tiles,
)
from terracelake.llm.words import WHITE_SPACE, TokenizedBatch
from terracelake.operators.components import (
    find_connected_components,
    join_component_labels,
)
from terracelake.operators.dedup import first_per_key
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import SizedDataFrame, materialize, materialize_with_size

SHINGLE_WORDS = 5
# Approximate limits on the number of texts and bytes in a block of candidates.
BLOCK_TEXTS, BLOCK_BYTES = 128, 4 << 20
# About this many texts of a large cluster are replicated to all its blocks, to connect them in the first pass.
ANCHORS = 16

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, digest binary, signature binary"
_MATMUL_BLOCK_COLUMNS = 16_384


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: ChosenPathSearch = ChosenPathSearch(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` and ``n_rows`` per ``doc_id``.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words match nothing.
    Rows with the same id are one document, which can match through any of its texts. Rows with a null id are never
    matched; they share one result row, marked as kept. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("id"), "text")
    sketches = materialize(
        repartition_small_input(texts).mapInArrow(
            partial(_compute_sketches, shingle_words), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    with_first_id = eligible.join(
        materialize_with_size(duplicate_digests, "copies").for_join(), "digest", "left"
    )
    unique = with_first_id.filter("first IS NULL").select("id", "signature")
    signatures = materialize(
        unique.union(
            with_first_id.filter("id = first").select("id", "signature").distinct()
        ),
        "sets",
    )

    clusters = find_connected_components(search.candidate_links(signatures))
    candidates = materialize(
        texts.join(clusters.for_join().toDF("id", "group"), "id").distinct(),
        "candidates",
    )
    compare = partial(
        _link_similar_texts, shingle_words, Fraction(str(search.threshold))
    )
    groups = _cluster_verified_duplicates(
        candidates, compare, with_first_id.filter("id != first").select("id", "first")
    )

    counts = sketches.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    labelled = join_component_labels(counts, "id", groups, "component_id")
    return labelled.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component_id",
        "id <=> component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: ChosenPathSearch = ChosenPathSearch(),
) -> DataFrame:
    """Keep one row for each group's smallest ``doc_id``, plus all rows with a null id, preserving every column."""
    groups = find_near_duplicate_groups(documents, shingle_words, search)
    affected_ids = materialize_with_size(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"), "affected"
    ).for_join()
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    duplicate_id_rows = rows.join(affected_ids.filter("kept"), "doc_id", "left_semi")
    deduplicated = rows.join(affected_ids, "doc_id", "left_anti").union(
        first_per_key(duplicate_id_rows, ["doc_id"], ["text"])
    )
    return deduplicated.select("row.*")


def _cluster_verified_duplicates(
    candidates: DataFrame, compare: partial, exact_edges: DataFrame
) -> SizedDataFrame:
    """Find the connected components of ``exact_edges`` and the edges between similar candidates in each ``group``.

    Most clusters fit in one block. For larger ones, a first pass over blocks with shared anchors finds the largest
    component, and only the texts outside it are then compared with the rest of the cluster.
    """
    sizes = candidates.groupBy("group").agg(
        count("*").alias("size"), _count_blocks(lit(True)).alias("blocks")
    )
    large_clusters = materialize_with_size(sizes.filter("blocks > 1"), "large-clusters")
    members = candidates.join(large_clusters.for_join(), "group", "left").fillna(
        {"size": 1, "blocks": 1}
    )
    is_anchor = (
        f"pmod(xxhash64('anchor', id), size) < least({ANCHORS}, size div blocks)"
    )
    block_expr = f"explode(IF({is_anchor}, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))) AS block"
    anchored = members.selectExpr("*", block_expr).withColumn(
        "tile", xxhash64("group", "block")
    )
    edges = find_edges_within_tiles(
        anchored.selectExpr("tile", "id", "text", "false AS settled"), compare
    )
    components = find_connected_components(edges.union(exact_edges))
    if not large_clusters.count:
        return components

    labelled = join_component_labels(
        members.filter("blocks > 1"), "id", components, "part"
    )
    largest_components = (
        labelled.groupBy("group", "part")
        .count()
        .groupBy("group")
        .agg(expr("max(struct(count, part)).part AS main"))
    )
    labelled = labelled.join(
        materialize_with_size(largest_components, "main-parts").for_join(), "group"
    )
    labelled = materialize(
        labelled.selectExpr("group", "id", "text", "part = main AS settled"),
        "split-clusters",
    )
    block_counts = labelled.groupBy("group").agg(
        _count_blocks(~col("settled")).alias("open_blocks"),
        _count_blocks(col("settled")).alias("settled_blocks"),
    )
    unresolved = materialize_with_size(
        block_counts.filter("open_blocks > 0"), "unsettled-clusters"
    )
    if not unresolved.count:
        return components
    tiles = replicate_to_tiles(labelled.join(unresolved.for_join(), "group")).select(
        "tile", "id", "text", "settled"
    )
    extra_edges = materialize_with_size(
        find_edges_within_tiles(tiles, compare), "further-links"
    )
    return (
        find_connected_components(components.rows.union(extra_edges.rows))
        if extra_edges.count
        else components
    )


def _count_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for a cluster's texts that satisfy ``condition``."""
    block_fraction = least(
        greatest(octet_length("text") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS)), lit(1)
    )
    return ceil(F.sum(when(condition, block_fraction).otherwise(0)))


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = TokenizedBatch(batch["text"], WHITE_SPACE).shingle_sets(
            shingle_words
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        columns = [
            batch["id"],
            np.diff(offsets),
            digests,
            compute_minhash_signatures(shingles, offsets),
        ]
        yield pa.record_batch(columns, ["id", "n_shingles", "digest", "signature"])


def _link_similar_texts(
    shingle_words: int, threshold: Fraction, tiles: pa.RecordBatch, forest: UnionFind
) -> None:
    """Connect texts in each tile whose Jaccard similarity meets the threshold, using exact integer arithmetic."""
    row_offset = 0
    for batch in align_batches_to_groups(split_batches([tiles]), "tile"):
        shingles, offsets = TokenizedBatch(batch["text"], WHITE_SPACE).shingle_sets(
            shingle_words
        )
        matches = []
        for tile in slice_by_key(batch["tile"].to_numpy()):
            sizes = np.diff(offsets[tile.start : tile.stop + 1])
            intersection = _count_shared_shingles(
                shingles[offsets[tile.start] : offsets[tile.stop]], sizes
            )
            union = sizes[:, None] + sizes - intersection
            matches.append(
                np.argwhere(
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                + tile.start
            )
        forest.connect(*(np.concatenate(matches) + row_offset).T)
        row_offset += len(batch)


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for pairs of different sets by multiplying the incidence matrix by its transpose."""
    _, codes, frequency = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequency[codes] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(frequency > 1)[codes[is_shared]] - 1
    n_shared = np.count_nonzero(frequency > 1)
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_shared, _MATMUL_BLOCK_COLUMNS):
        incidence = np.zeros(
            (len(sizes), min(_MATMUL_BLOCK_COLUMNS, n_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _MATMUL_BLOCK_COLUMNS)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
