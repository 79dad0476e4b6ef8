"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``span`` consecutive words, the n-gram with the minimum hash is selected as a fingerprint. Two texts
that share such a window therefore share a fingerprint. Each fingerprint is stored with its context words as a seed,
so a match can be extended in both directions after the join without rereading the texts, which are never shuffled.

Texts are split into words on non-alphanumeric ASCII characters, with A-Z lowercased. Words are compared by their
64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from terracelake.llm.arrays import let
from terracelake.llm.batches import split_batches
from terracelake.llm.words import NOT_ALPHANUMERIC, TokenizedBatch, mix_hashes
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import SizedDataFrame, materialize, materialize_with_size

WINDOW_WORDS = 13
# A document is contaminated when at least 1 / CONTAMINATION_DENOMINATOR of its words match benchmark text.
CONTAMINATION_DENOMINATOR = 20
# A bitmap prefilters document fingerprints before the join. A denser bitmap only passes more false positives to it.
BITS_PER_FINGERPRINT = 4_096
MAX_FILTER_BITS = 1 << 27

_SEED_FIELDS = ["span", "gram", "fingerprint", "position", "before", "after"]
_SEEDS = """array<struct<
    span: int, gram: int, fingerprint: bigint, position: bigint, before: array<bigint>, after: array<bigint>>>"""
# Padding for context beyond either end of a text. Items and documents use different values so extension stops there.
_ITEM_EDGE, _DOCUMENT_EDGE = 0, 1


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each document row.

    A word counts as a hit if it is part of a match of ``window`` consecutive words of a benchmark item, or of an
    entire shorter item. ``spans`` lists the matched word ranges as zero-based, half-open intervals.
    Null and empty texts in either input have no words. Each row is evaluated on its text alone, so IDs may be null or
    duplicated; an item with a null ``item_id`` produces hits but is not listed. Other columns are ignored.
    """
    scanned_df, hits = _scan(documents, benchmark, window)
    joined_df = scanned_df.drop("seeds").join(
        hits.for_join().drop("n_words"), "text_key", "left"
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_is_contaminated(denominator), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    _, hits = _scan(documents, benchmark, window)
    contaminated_df = (
        hits.for_join().filter(_is_contaminated(denominator)).select("text_key")
    )
    return documents.join(
        contaminated_df,
        _hash_text(documents["text"]) == contaminated_df["text_key"],
        "left_anti",
    )


def _scan(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, SizedDataFrame]:
    """Return all document rows with their ``text_key`` join key, and the hits for each distinct matching text."""
    items_df = repartition_small_input(benchmark.select("item_id", "text"))
    winnowed_df = items_df.mapInArrow(
        partial(_winnow_items, window),
        f"{items_df.drop('text').schema.toDDL()}, seeds {_SEEDS}",
    )
    item_seeds = materialize_with_size(
        winnowed_df.select("item_id", inline("seeds")).drop("position").distinct(),
        "item-seeds",
    )
    spans = [
        span for (span,) in item_seeds.rows.select("span").distinct().collect()
    ] or [window]
    bit_map = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_seeds)
    )

    texts_df = repartition_small_input(
        documents.select("doc_id", _hash_text(col("text")).alias("text_key"), "text")
    )
    schema = f"{texts_df.drop('text').schema.toDDL()}, n_words bigint, seeds {_SEEDS}"
    scanned_df = materialize(
        texts_df.mapInArrow(partial(_winnow_documents, spans, bit_map), schema),
        "document-seeds",
    )
    candidates_df = (
        scanned_df.filter(size("seeds") > 0).drop("doc_id").dropDuplicates(["text_key"])
    )
    item_seeds_df = item_seeds.for_join().withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    matched_df = candidates_df.select("text_key", "n_words", inline("seeds")).join(
        item_seeds_df, ["span", "gram", "fingerprint"]
    )

    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + col("gram") + _common_prefix_length("after", "item_after")
    extended_df = matched_df.withColumns({"start": start, "end": end}).filter(
        "end - start >= span"
    )
    hits_df = extended_df.groupBy("text_key", "n_words").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        collect_set(struct("start", "end")).alias("spans"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return scanned_df, materialize_with_size(
        hits_df.withColumn("spans", _merge_spans("spans")).withColumn("n_hit", n_hit),
        "hits",
    )


def _hash_text(text: Column) -> Column:
    return unhex(md5(text))


def _is_contaminated(denominator: int) -> Column:
    return col("n_hit") * denominator >= col("n_words")


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the number of leading words that two context arrays share."""
    return (
        array_position(
            array_append(zip_with(left_col, right_col, lambda a, b: a == b), False),
            False,
        )
        - 1
    )


def _merge_spans(spans: str) -> Column:
    """Merge overlapping or adjacent spans: sort starts and ends separately, then split where end < next start."""

    def merge_sorted(pairs: Column) -> Column:
        opening = F.filter(
            pairs,
            lambda pair, i: coalesce(
                get(pairs, i - 1)["end"] < pair["start"], lit(True)
            ),
        )
        closing = F.filter(
            pairs,
            lambda pair, i: coalesce(
                pair["end"] < get(pairs, i + 1)["start"], lit(True)
            ),
        )
        return zip_with(opening["start"], closing["end"], _make_span)

    return let(
        zip_with(sort_array(f"{spans}.start"), sort_array(f"{spans}.end"), _make_span),
        merge_sorted,
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _build_bitmap_filter(seeds: SizedDataFrame) -> np.ndarray:
    """Build a bitmap with the bit for each seed fingerprint set. ``MAX_FILTER_BITS`` limits its size."""
    cells = np.zeros(
        min(seeds.count * BITS_PER_FINGERPRINT, MAX_FILTER_BITS) // 64 + 1, np.int64
    )
    cell_index = expr(f"shiftrightunsigned(fingerprint, 6) % {len(cells)} AS cell")
    cell_bits = (
        seeds.rows.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells.view(np.uint64)


def _winnow_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedBatch(batch["text"], NOT_ALPHANUMERIC)
        item_spans = np.minimum(words.counts, window)
        selected = []
        for span in {window, *item_spans.tolist()} - {0}:
            positions, fingerprints = _winnow(words, span)
            is_item_span = item_spans[words.owners[positions]] == span
            selected.append((span, positions[is_item_span], fingerprints[is_item_span]))
        yield batch.drop_columns("text").append_column(
            "seeds", _build_seeds(words, selected, _ITEM_EDGE)
        )


def _winnow_documents(
    spans: Sequence[int], bit_map: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = bit_map.value
    for batch in split_batches(batches):
        words = TokenizedBatch(batch["text"], NOT_ALPHANUMERIC)
        selected = []
        for span in spans:
            positions, fingerprints = _winnow(words, span)
            is_candidate = (
                cells[(fingerprints >> 6) % len(cells)] >> (fingerprints & 63) & 1 == 1
            )
            selected.append((span, positions[is_candidate], fingerprints[is_candidate]))
        batch_with_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield batch_with_counts.append_column(
            "seeds", _build_seeds(words, selected, _DOCUMENT_EDGE)
        )


def _ngram_size(span: int) -> int:
    """Return the n-gram size, balancing fewer chance matches (longer) against fewer fingerprints (shorter)."""
    return span - 2 * span // 5


def _winnow(words: TokenizedBatch, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of the minimum-hash n-gram per ``span``-word window, leftmost on ties."""
    ngram_hashes = words.gram_hashes(_ngram_size(span))
    min_hashes = ngram_hashes.copy()
    min_offsets = np.zeros(len(ngram_hashes), np.int32)
    for step in range(1, span - _ngram_size(span) + 1):
        np.copyto(
            min_offsets[:-step], step, where=ngram_hashes[step:] < min_hashes[:-step]
        )
        np.minimum(min_hashes[:-step], ngram_hashes[step:], out=min_hashes[:-step])
    window_starts = np.flatnonzero(words.remaining >= span)
    positions = window_starts + min_offsets[window_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, mix_hashes(ngram_hashes[positions])


def _build_seeds(
    words: TokenizedBatch,
    selected: Sequence[tuple[int, np.ndarray, np.ndarray]],
    pad_value: int,
) -> pa.Array:
    """Return each text's selected fingerprints with ``span - gram`` context words on each side, nearest first."""

    def gather_context(text_indices: np.ndarray, word_indices: np.ndarray) -> pa.Array:
        in_bounds = (word_indices >= words.bounds[text_indices, None]) & (
            word_indices < words.bounds[text_indices + 1, None]
        )
        hashes = np.where(
            in_bounds, words.hashes.view(np.int64)[word_indices * in_bounds], pad_value
        )
        return pa.ListArray.from_arrays(
            np.arange(len(word_indices) + 1) * word_indices.shape[1], hashes.ravel()
        )

    seeds = []
    for span, positions, fingerprints in selected:
        ngram_size, text_indices = _ngram_size(span), words.owners[positions]
        offsets = np.arange(span - ngram_size)
        contexts = gather_context(
            text_indices, positions[:, None] - 1 - offsets
        ), gather_context(text_indices, positions[:, None] + ngram_size + offsets)
        sizes = np.full(len(positions), span, np.int32), np.full(
            len(positions), ngram_size, np.int32
        )
        fields = [
            *sizes,
            fingerprints.view(np.int64),
            positions - words.bounds[text_indices],
            *contexts,
        ]
        seeds.append(pa.StructArray.from_arrays(fields, _SEED_FIELDS))
    all_positions = np.concatenate([positions for _, positions, _ in selected])
    order = np.argsort(all_positions, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(all_positions[order], words.bounds),
        pa.concat_arrays(seeds).take(order),
    )
