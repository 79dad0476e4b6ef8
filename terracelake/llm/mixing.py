"""Corpus mixing to target weights, by allocating a token budget over a hierarchy such as domain, language and source.

A node's capacity is its token count times ``max_epochs``. Each node splits its budget among its children by weight,
and any allocation above a child's capacity is redistributed to its siblings. The excess moves to the parent's
siblings only when the whole subtree is at capacity. Each leaf then samples its documents epoch by epoch, with a
different seeded order per epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from terracelake.functions import ColumnOrName, as_column
from terracelake.operators.ordering import with_running_total
from terracelake.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    A weight is looked up by the node's full path, like ``"web/en"``, then by its name. Unlisted nodes, including
    null, use ``default``. A weight of 0 excludes a subtree, even if the budget then cannot be met.
    """

    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of this level's node at ``path``."""
        weights = create_map(*map(lit, chain.from_iterable(self.weights.items()))).cast(
            "map<string, double>"
        )
        lookup_keys = array_join(path, "/", ""), element_at(path, -1)
        return coalesce(
            *(try_element_at(weights, key) for key in lookup_keys),
            lit(float(self.default))
        )


@dataclass(frozen=True)
class Mixture:
    """A hierarchy of ``levels`` and its ``total_tokens`` budget, which defaults to the corpus token count."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0


def sample_mixture(
    documents: DataFrame,
    tokens: ColumnOrName,
    mixture: Mixture,
    epoch: str | None = "epoch",
) -> DataFrame:
    """Return the sampled rows with all their columns, once for each epoch in which they are sampled.

    The zero-based epoch number is written to the column ``epoch``, replacing any of that name; None omits it.
    Documents are never split, so a leaf can exceed its budget by less than its last document. Rows of a leaf with
    the same ``doc_id``, including null, are sampled together. Null or negative ``tokens`` count as 0, and null is a
    valid node name. Sampling is independent of partitioning, and empty input gives an empty result.
    """
    path = array(
        *(as_column(level.column).cast("string") for level in mixture.levels)
    ).alias("path")
    counts = documents.select(
        "doc_id",
        path,
        greatest(as_column(tokens).cast("bigint"), lit(0)).alias("tokens"),
    )
    token_counts, metrics = materialize_with_metrics(
        counts, "token-counts", tokens=F.sum("tokens")
    )
    total_tokens = (
        (metrics["tokens"] or 0)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    budgets = leaf_budgets(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("supply")),
        mixture,
        total_tokens,
    )
    epoch_budgets = budgets.filter("budget > 0").selectExpr(
        "path", "budget div supply AS whole_epochs", "budget % supply AS rest"
    )
    leaves = materialize_with_size(epoch_budgets, "leaf-budgets")

    # Find a sort key cutoff for the final partial epoch, so that documents are selected by a filter instead of a sort.
    sort_key = xxhash64(lit(mixture.seed), "whole_epochs", "doc_id")
    grouped = token_counts.join(leaves.for_join().filter("rest > 0"), "path").groupBy(
        "path", "rest", sort_key.alias("place")
    )
    tokens_per_key = grouped.agg(F.sum("tokens").alias("tokens"))
    running_totals = with_running_total(
        tokens_per_key, "read", col("tokens"), ["place"], ["path"]
    )
    cutoffs = (
        running_totals.filter("read - tokens < rest")
        .groupBy("path")
        .agg(F.max("place").alias("last_place"))
    )
    sampling_plan = materialize_with_size(
        leaves.rows.join(cutoffs, "path", "left"), "leaf-cuts"
    )

    epochs = col("whole_epochs") + when(sort_key <= col("last_place"), 1).otherwise(0)
    rows = documents.select(struct("*").alias("row"), "doc_id", path).join(
        sampling_plan.for_join(), "path"
    )
    sampled = rows.filter(epochs > 0).select(
        "row", explode(sequence(lit(0), epochs.cast("int") - 1)).alias("number")
    )
    result = (
        sampled.withColumn("row", col("row").withField(epoch, col("number")))
        if epoch
        else sampled
    )
    return result.select("row.*")


def leaf_budgets(
    leaf_token_counts: DataFrame, mixture: Mixture, total_tokens: int
) -> DataFrame:
    """Add a ``budget`` to each leaf's ``path`` and ``supply``. Budgets sum to ``total_tokens`` if capacity allows."""
    paths = [F.slice("path", 1, depth) for depth in range(1, len(mixture.levels) + 1)]
    is_included = reduce(
        and_, (level.weight(path) > 0 for level, path in zip(mixture.levels, paths))
    )
    capacity = when(
        is_included, floor(col("supply") * float(mixture.max_epochs))
    ).otherwise(0)
    leaves = materialize(leaf_token_counts.withColumn("capacity", capacity), "leaves")
    budgets = None
    for depth, (level, path) in enumerate(zip(mixture.levels, paths)):
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(path.alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(col("path"))}
        )
        if depth:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "pool"), "parent")
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("pool", lit(total_tokens))
            )
    return (
        leaves.select("path", "supply")
        .join(budgets, "path", "left")
        .fillna({"budget": 0})
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``pool`` among siblings in proportion to weight, capped at their capacity (weighted water-filling).

    Siblings saturate in order of capacity per unit of weight. Each node's candidate rate assumes that all earlier
    siblings are saturated; the actual rate is the maximum of these. Rounding running totals keeps the sum exact.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    cumulative_window = ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    descending_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = (
        col("pool") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    allocation = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    return (
        nodes.withColumn(
            "rate", remaining_budget / F.sum("weight").over(descending_window)
        )
        .withColumn("share", allocation)
        .withColumn(
            "reached", F.round(F.sum("share").over(cumulative_window)).cast("bigint")
        )
        .select(
            "path",
            (col("reached") - lag("reached", 1, 0).over(ascending_window)).alias(
                "budget"
            ),
        )
    )
