"""Tests for mixture sampling and token budget allocation, using exact iterative redistribution as a reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from terracelake.llm.mixing import MixtureLevel, Mixture, leaf_budgets, sample_mixture
from tests.comparing import collect_sorted_rows
from tests.llm.making import with_conflicting_columns

WEIGHTS = {"a": 5, "b": 3, "c": 1, "d": 0}


def brute_force_allocation(
    capacities: dict[tuple, int], budget: Fraction, depth: int = 0
) -> dict[tuple, Fraction]:
    if depth == 3:
        return dict.fromkeys(capacities, budget)
    subtrees = {
        path[depth]: {
            other: n for other, n in capacities.items() if other[depth] == path[depth]
        }
        for path in capacities
    }
    shares = dict.fromkeys(subtrees, Fraction(0))
    while (
        unsaturated := [
            name for name in shares if shares[name] < sum(subtrees[name].values())
        ]
    ) and sum(shares.values()) < budget:
        rate = (budget - sum(shares.values())) / sum(
            WEIGHTS[name] for name in unsaturated
        )
        shares |= {
            name: min(sum(subtrees[name].values()), shares[name] + rate * WEIGHTS[name])
            for name in unsaturated
        }
    return {
        path: n
        for name in shares
        for path, n in brute_force_allocation(
            subtrees[name], Fraction(shares[name]), depth + 1
        ).items()
    }


@pytest.mark.parametrize("total", [1_001, 150_000, 10**12])
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark, total):
    rng = random.Random(1)
    available_tokens = {
        tuple(rng.choices("abcd", k=3)): rng.choice([0, 3, 200, 9_000])
        for _ in range(80)
    }
    mixture = Mixture([MixtureLevel(name, WEIGHTS) for name in "xyz"], max_epochs=2.5)
    supply_df = spark.createDataFrame(
        [(list(path), n) for path, n in available_tokens.items()],
        "path array<string>, supply bigint",
    )
    budgets = {
        tuple(row.path): row.budget
        for row in leaf_budgets(supply_df, mixture, total).collect()
    }
    capacities = {
        path: 0 if "d" in path else int(2.5 * n_tokens)
        for path, n_tokens in available_tokens.items()
    }
    assert sum(budgets.values()) == min(total, sum(capacities.values()))
    for path, expected in brute_force_allocation(capacities, Fraction(total)).items():
        assert abs(budgets[path] - expected) < 3 and budgets[path] <= capacities[path]


def test_samples_full_epochs_then_seeded_partial_epoch(spark, many_partitions):
    rows = [(n, "en", "big", 10) for n in range(300)] + [
        (n, "en", "tiny", 10) for n in range(300, 304)
    ]
    rows += [(n, None, None, 10) for n in range(400, 440)] + [
        (500, "de", "big", 10),
        (None, "en", "tiny", None),
    ] * 2
    documents_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id bigint, lang string, source string, size int"
        )
    )
    levels = [MixtureLevel("lang", {"de": 0}), MixtureLevel("source", {"en/tiny": 2})]
    sampled_df = sample_mixture(
        documents_df.withColumn("epoch", lit("extra")),
        "size",
        Mixture(levels, total_tokens=1_010),
    )
    assert sampled_df.columns == [*documents_df.columns, "epoch"]
    sampled_rows = collect_sorted_rows(sampled_df, "source", "epoch", "doc_id", "path")
    doc_counts = Counter((source, epoch) for source, epoch, *_ in sampled_rows)
    assert doc_counts == {
        ("tiny", 0): 6,
        ("tiny", 1): 6,
        ("big", 0): 43,
        (None, 0): 40,
        (None, 1): 11,
    }
    same_seed_df, other_seed_df = (
        sample_mixture(
            documents_df.repartition(7), "size", Mixture(levels, 1_010, seed=seed)
        )
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(same_seed_df, "source", "epoch", "doc_id", "path")
        == sampled_rows
        != collect_sorted_rows(other_seed_df, "source", "epoch", "doc_id", "path")
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
