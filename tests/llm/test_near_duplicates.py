"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as a reference."""

import random
import re
from itertools import combinations

import pytest

from terracelake.llm import near_duplicates
from terracelake.llm.chosen_path import ChosenPathSearch
from terracelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import collect_sorted_rows
from tests.llm.making import make_documents_df, generate_text


def brute_force_near_duplicates(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_changes):
        words[index] = f"changed{seed}"
    return " ".join(words)


def test_edge_case_texts_and_threshold_boundary_match_brute_force(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "la " * 50,
        "la " * 9,
    ]
    texts += [
        " ".join(words[:103]),
        " ".join(words[:83]),
        " ".join(words[21:103]),
        long_text,
        long_text[:-20_000],
        long_text[:100_000],
    ]
    chain_words = generate_text(3, 300).split()
    rows = list(
        enumerate(
            [*texts, *(" ".join(chain_words[i : i + 100]) for i in range(0, 200, 9))],
            -5,
        )
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), 4).drop("n_rows")
    ) == brute_force_near_duplicates(rows, 4)


def test_oversized_nodes_and_large_clusters_match_brute_force(
    spark, cluster_scale, monkeypatch
):
    monkeypatch.setattr("terracelake.scratch.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 2)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 60)
    mutated = [mutate_text(base_text, 1 + seed % 6, seed) for seed in range(120)]
    templated = [
        f"{shared_prefix} {generate_text(seed, 30)}" for seed in range(10, 160)
    ]
    near_duplicate_texts = [
        f"{text} and more" for text in mutated[::7] + templated[::7]
    ]
    texts = [*mutated, *templated, *near_duplicate_texts, *[generate_text(3, 40)] * 100]
    rows = list(enumerate(random.Random(4).sample(texts, len(texts))))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 5, ChosenPathSearch(leaf_size=6, max_depth=2)
    )
    assert collect_sorted_rows(groups_df.drop("n_rows")) == brute_force_near_duplicates(
        rows, 5
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    rows = [
        (3, first),
        (2, first + " x"),
        (2, first + " x"),
        (5, second),
        (6, None),
        (7, None),
        (None, first),
        (None, first),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, None, 2, 5, 6, 7)
    ]


def test_higher_recall_requires_more_trees():
    assert ChosenPathSearch(recall=0.9).trees < ChosenPathSearch(recall=0.999).trees
    assert ChosenPathSearch(threshold=1.0).trees == 1
    with pytest.raises(ValueError):
        ChosenPathSearch(recall=1.0)
