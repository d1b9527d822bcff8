"""Mix a corpus to target weights by hierarchical budgeting, using built-in functions only.

A token budget is allocated top-down over a tree of domains, languages and sources. A node with too
few tokens is capped at its capacity, and the shortfall is redistributed to its siblings; it moves
to an ancestor's siblings only when the whole subtree is exhausted. Each leaf then reads its
documents in a seeded random order per epoch until it reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    try_element_at,
    xxhash64,
)

from demandloom.llm.grouping import join_ids, deduplicate_by_id, with_offsets
from demandloom.llm.tables import read_documents
from demandloom.sources.scratch import stage

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration of the target data mixture.

    Attributes:
        domains: Mapping from domain to its sources. Unlisted sources belong to the domain
            ``UNKNOWN``, which also replaces a null language or source.
        weights: For each of the ``LEVELS``, the weight of each name relative to its siblings.
            Unlisted names default to 1, and a weight of 0 excludes a name.
        size: Token budget, as a multiple of the corpus token count.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Random seed for the document order in each epoch.

    Raises:
        ValueError: If a weight is negative or is given for an unknown level.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    size: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        for level, weights in self.weights.items():
            if level not in LEVELS or min(weights.values(), default=0) < 0:
                raise ValueError(
                    f"Weights must be at least 0 and belong to one of {LEVELS}"
                )

    def domain(self) -> Column:
        """Return a column that maps each row's ``source`` to its domain."""
        by_source = {
            source: name for name, sources in self.domains.items() for source in sources
        }
        return _lookup_or_default("source", by_source, UNKNOWN)

    def weight(self, level: str) -> Column:
        """Return a column with each row's weight at the given level."""
        weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return _lookup_or_default(level, weights, 1.0)


STANDARD_RECIPE = MixtureRecipe(
    domains={
        "web": [f"src{number}" for number in range(10)],
        "news": [f"src{number}" for number in range(10, 15)],
        "books": [f"src{number}" for number in range(15, 20)],
    },
    weights={"domain": {"web": 5, "news": 2, "books": 3}, "lang": {"en": 3}},
    max_epochs=2,
)


def select_mixture(
    documents: DataFrame, recipe: MixtureRecipe, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per ``doc_id`` and ``epoch``.

    Each row also has the document's leaf (``domain``, ``lang``, ``source``) and ``n_tokens``, the
    ``leaf_budget``, its token ``offset`` within the leaf, and the selected token count ``n_taken``.
    Only a leaf's last document can be truncated, so ``n_taken`` sums to exactly the leaf's budget.

    ``n_tokens`` defaults to the word count plus one end-of-document token. Every document counts
    as at least one token, so null and empty texts are sampled like any other. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    if n_tokens is None:
        n_tokens = regexp_count("text", lit(r"\S+")) + 1
    doc_sizes = deduplicate_by_id(documents, "doc_id").select(
        "doc_id",
        *[coalesce(name, lit(UNKNOWN)).alias(name) for name in ("lang", "source")],
        greatest(n_tokens.cast("long"), lit(1)).alias("n_tokens"),
    )
    doc_sizes = stage(doc_sizes.withColumn("domain", recipe.domain()))
    leaves = stage(doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_tokens")))

    epochs = explode(lit(list(range(recipe.max_epochs))).cast("array<int>"))
    sort_key = xxhash64(lit(recipe.seed), "epoch", "doc_id")
    doc_epochs = doc_sizes.withColumn("epoch", epochs).withColumn("draw", sort_key)
    leaf_epochs = (
        allocate_budgets(leaves, recipe)
        .withColumn("epoch", epochs)
        .selectExpr(
            *LEVELS, "epoch", "epoch * n_tokens AS epoch_start", "budget AS leaf_budget"
        )
        .filter("epoch_start < leaf_budget")
    )
    doc_offsets = with_offsets(
        doc_epochs, [*LEVELS, "epoch"], ["draw", "doc_id"], col("n_tokens"), leaf_epochs
    )
    return (
        doc_offsets.withColumn("offset", col("epoch_start") + col("before"))
        .withColumn("n_taken", least("n_tokens", col("leaf_budget") - col("offset")))
        .filter("n_taken > 0")
        .select(
            "doc_id", "epoch", *LEVELS, "n_tokens", "leaf_budget", "offset", "n_taken"
        )
    )


def mix_documents(
    documents: DataFrame, recipe: MixtureRecipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return each document's full, unchanged row once per time ``select_mixture`` samples it."""
    documents = deduplicate_by_id(documents, "doc_id")
    sampled_ids = stage(select_mixture(documents, recipe, n_tokens).select("doc_id"))
    return join_ids(documents, sampled_ids, "doc_id", "inner")


def allocate_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a token ``budget`` to materialized ``leaves``, which have ``LEVELS`` and ``n_tokens``.

    Excluded leaves are dropped. If the rest can't cover the total budget, each is allocated its
    full capacity. Siblings are processed in a single task, with one row each.
    """
    total_budget = recipe.size * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
    leaves = leaves.filter(least(*map(recipe.weight, LEVELS)) > 0).withColumn(
        "root", lit(0)
    )
    parents = None
    for depth, level in enumerate(LEVELS):
        parent_keys = ["root", *LEVELS[:depth]]
        nodes = leaves.groupBy(*parent_keys, level).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        if parents is None:
            nodes = nodes.withColumn("budget", lit(total_budget))
        else:
            nodes = nodes.join(parents.drop("n_tokens"), parent_keys)
        capacity = col("n_tokens") * recipe.max_epochs
        parents = _allocate_child_budgets(
            nodes, parent_keys, level, recipe.weight(level), capacity
        )
    return parents.select(
        *LEVELS, "n_tokens", F.round("budget").cast("long").alias("budget")
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard mixture, with a token budget equal to the corpus size."""
    return select_mixture(read_documents(spark, data_dir), STANDARD_RECIPE)


def _allocate_child_budgets(
    nodes: DataFrame,
    parent_keys: Sequence[str],
    level: str,
    weight: Column,
    capacity: Column,
) -> DataFrame:
    """Split the parent's ``budget`` among its children by weight, capping each at its capacity.

    This is water-filling: children saturate in order of capacity per unit weight. Each child gives
    a candidate rate, the remaining budget per unit of remaining weight if all earlier children are
    saturated. The maximum candidate is the actual allocation rate.
    """
    asc_window = Window.partitionBy(*parent_keys).orderBy(capacity / weight, level)
    cumulative_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = Window.partitionBy(*parent_keys).orderBy(
        (capacity / weight).desc(), desc(level)
    )
    remaining_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = col("budget") - (
        F.sum(capacity).over(cumulative_window) - capacity
    )
    nodes = nodes.withColumn(
        "rate", remaining_budget / F.sum(weight).over(remaining_window)
    )
    rate = F.max("rate").over(Window.partitionBy(*parent_keys))
    return nodes.withColumn("budget", least(capacity, rate * weight)).drop("rate")


def _lookup_or_default(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, col(column)), lit(default))
