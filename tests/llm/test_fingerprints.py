"""Tests for Order MinHash collision probability and sensitivity to edits."""

import random
from collections import Counter
from itertools import combinations

import pytest

from terracelake.llm.fingerprints import (
    CHARACTERS,
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from tests.comparing import physical_plan
from tests.llm.making import make_documents_df, generate_text


def compute_similarities(spark, pairs: list[tuple], **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    signatures_df = pairs_df.select(
        order_minhash("a", **options).alias("a"),
        order_minhash("b", **options).alias("b"),
    )
    return [
        value
        for (value,) in signatures_df.select(signature_similarity("a", "b")).collect()
    ]


def collision_probability(first: list[str], second: list[str]) -> float:
    """Return the probability that the two lowest-hashed (word, occurrence) tokens are in both texts, in the same order."""

    def index_positions(words: list[str]) -> dict:
        counts = Counter()
        return {
            (word, counts.update([word]) or counts[word]): position
            for position, word in enumerate(words)
        }

    a = index_positions(first)
    b = index_positions(second)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant_pairs / len(list(combinations(a.keys() | b.keys(), 2)))


def test_mean_similarity_matches_collision_probability(spark):
    first = random.Random(1).choices("abcdefgh", k=60)
    second = first[40:] + list("xyz") + first[:30]
    salted = [
        tuple(" ".join(f"{word}{salt}" for word in words) for words in (first, second))
        for salt in range(300)
    ]
    scores = compute_similarities(spark, salted, k=1)
    assert sum(scores) / len(scores) == pytest.approx(
        collision_probability(first, second), abs=0.025
    )


def test_similarity_decreases_with_edits_and_reordering(spark):
    words = generate_text(1, 40_000).split()
    other = generate_text(2, 40_000).split()
    variants = [
        words,
        words[:38_000] + other[:2_000],
        words[20_000:] + words[:20_000],
        words[:20_000] + other[:20_000],
        other,
    ]
    scores = compute_similarities(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants]
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1.0,
        0.0,
    )
    unspaced = generate_text(3, 100).replace(" ", "")
    assert (
        0.5
        < compute_similarities(
            spark,
            [(unspaced, f"新しい文を少し足しました{unspaced[20:]}")],
            k=4,
            unit=CHARACTERS,
        )[0]
        < 1
    )


def test_computes_edge_case_signatures_without_python_udfs(spark):
    texts = [None, "", " \n", "one", "one", "la " * 2, "la " * 5_000]
    signatures_df = make_documents_df(spark, [(None, text) for text in texts]).select(
        signature_to_hex(order_minhash("text"))
    )
    signatures = [value for (value,) in signatures_df.collect()]
    assert [signatures.index(value) for value in signatures] == [0, 0, 0, 3, 3, 5, 6]
    assert {len(value) for value in signatures} == {
        512
    } and "EvalPython" not in physical_plan(signatures_df)
