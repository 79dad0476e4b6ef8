"""Tests comparing winnowing-based decontamination with a brute-force n-gram search."""

import random
import re

import pytest

from terracelake.llm import decontamination
from terracelake.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.comparing import collect_sorted_rows
from tests.llm.making import make_documents_df, generate_text, with_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        n = min(len(item), 13)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if item}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams
        ):
            hits.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        len(words),
        sorted(hits),
        sorted(matched_ids - {None}),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_benchmark_overlap_matches_brute_force(
    spark, cluster_scale, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr("terracelake.scratch.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(1)
    item = generate_text(1, 40).split()
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[20:])),
        (9, " ".join(item[20:])),
        (None, "No id"),
        (1, None),
        (2, "?!"),
    ]
    items += [
        (3, "Straße"),
        (4, "la " * 20),
        *((20 + n, " ".join(rng.choices("xy", k=n))) for n in range(6, 30, 2)),
    ]
    texts = [
        None,
        "",
        "no ID",
        "STRAßE, straSSe",
        "la " * 12,
        "la " * 3_000,
        f"{generate_text(2, 30_000)} {' '.join(item)}",
    ]
    texts += [
        f"{generate_text(n, 247)} {'-'.join(item[n : n + 12 + n % 2]).upper()} {'z' * (n % 3)}"
        for n in range(3, 28)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 400))) for _ in range(40)]
    overlap = compute_benchmark_overlap(
        make_documents_df(spark, enumerate(texts)),
        with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA)),
    )
    rows = overlap.orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        hits = [position for start, end in row.spans for position in range(start, end)]
        assert (
            row.n_words,
            hits,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items)
        assert row.n_hit == len(hits)


def test_drops_contaminated_rows_by_text_not_id(spark):
    leaked = generate_text(1, 20)
    clean = generate_text(2, 20)
    documents = make_documents_df(
        spark, [(1, leaked), (1, clean), (1, clean), (None, leaked), (None, None)]
    )
    filtered_df = drop_contaminated(
        documents, spark.createDataFrame([(1, leaked)], ITEMS_SCHEMA)
    )
    assert filtered_df.columns == documents.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, None),
        (1, clean),
        (1, clean),
    ]
    assert (
        drop_contaminated(documents, spark.createDataFrame([], ITEMS_SCHEMA)).count()
        == 5
    )
