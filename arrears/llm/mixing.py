"""Mix sources to target weights over a tree of domains, languages and sources.

A total token budget flows down the tree by the weights of siblings. Where a
branch has fewer tokens than its share, its siblings take the shortage in
proportion to their weights; only what a whole branch can't use goes back to
its parent's siblings. Each leaf then gives its documents in seeded random
order, epoch after epoch, until its budget is met.

A leaf may hold a third of all rows, so no leaf is ever sorted whole: its
order is cut into slices by the leading bits of the random key, slice totals
show which slice reaches the budget, and only that slice is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

SLICE_BITS = 12  # leading key bits that cut each leaf's random order into slices
MAX_LEAVES = 100_000  # leaves whose totals the driver may hold
_WORD = "[^\\x20\\x09-\\x0D]+"

Path = tuple[str | None, ...]


def word_tokens(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def share_out(budget: float, supply: Mapping[str | None, float], weight: Mapping[str | None, float]) -> dict[str | None, float]:
    """Split ``budget`` by weight; what one can't supply goes to the others by weight."""
    given = dict.fromkeys(supply, 0.0)
    scarce_first = sorted((n for n in supply if weight[n] > 0), key=lambda n: supply[n] / weight[n])
    open_weight = sum(weight[n] for n in scarce_first)
    for name in scarce_first:
        given[name] = min(float(supply[name]), max(budget, 0.0) * weight[name] / open_weight)
        budget -= given[name]
        open_weight -= weight[name]
    return given


def leaf_budgets(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Budget of every leaf path. ``weights`` name tree nodes by path; others weigh 1.

    A branch's supply counts only what its positively weighted leaves hold, so
    a shortage is met by siblings first and by an ancestor's siblings after.
    """

    def usable(path: Path) -> bool:
        return all(weights.get(path[: i + 1], 1.0) > 0 for i in range(len(path)))

    def descend(prefix: Path, below: Mapping[Path, float], amount: float) -> dict[Path, float]:
        depth = len(prefix)
        if prefix in below:
            return {prefix: amount}
        branches: dict[str | None, dict[Path, float]] = {}
        for path, tokens in below.items():
            branches.setdefault(path[depth], {})[path] = tokens
        held = {name: sum(t for p, t in leaves.items() if usable(p)) for name, leaves in branches.items()}
        shares = share_out(amount, held, {n: weights.get((*prefix, n), 1.0) for n in held})
        return {leaf: b for name, share in shares.items() for leaf, b in descend((*prefix, name), branches[name], share).items()}

    return descend((), supply, budget) if supply else {}


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[Path, float],
    *,
    budget_share: float,
    epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The chosen rows of ``docs`` with all their columns and ``mix_epoch`` (from 0).

    The budget is ``budget_share`` of all words of ``docs``. A leaf gives at
    most ``epochs`` passes over its documents, each in its own random order,
    and ends with the document that reaches its budget. NULL level values form
    leaves of their own. Documents without words are chosen with the slice
    around them, as they cost nothing. Rows that repeat an id are chosen or
    left together.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    placed = docs.withColumns(dict(zip(names, levels)))
    light = placed.select(F.col(id_col).alias("_id"), word_tokens(F.col(text_col)).alias("_tokens"), *names)
    light = saved(light, "mixing-leaves")
    totals = light.groupBy(*names).agg(F.sum("_tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; use coarser levels")
    held = {tuple(r[n] for n in names): r["tokens"] for r in totals}
    budgets = leaf_budgets(budget_share * sum(held.values()), {p: t * epochs for p, t in held.items()}, weights)

    # What is left of a leaf's budget for each of its epochs; at most MAX_LEAVES * epochs rows.
    plan = [(*p, e, b - e * held[p]) for p, b in budgets.items() for e in range(epochs) if b > e * held[p]]
    kinds = [f"{n} {light.schema[n].dataType.simpleString()}" for n in names]
    wanted = docs.sparkSession.createDataFrame(plan, ", ".join([*kinds, "mix_epoch int", "_budget double"]))
    ends = _ends(_join_leaves(light, wanted, names), names, seed)
    reached = ends.select(*[F.col(n).alias(f"{n}_") for n in names], F.col("mix_epoch").alias("_epoch"), "_end")
    same_leaf = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    limits = wanted.join(F.broadcast(reached), _all([*same_leaf, F.col("mix_epoch") == F.col("_epoch")]), "left")
    limits = limits.select(*names, "mix_epoch", F.coalesce("_end", F.lit(2**63 - 1)).alias("_end"))

    # Every document decides by its own key, so texts are never shuffled.
    chosen = _join_leaves(placed, limits, names).where(_order_key(F.col(id_col), seed) <= F.col("_end"))
    return chosen.select(*docs.columns, "mix_epoch")


def _order_key(doc_id: Column, seed: int) -> Column:
    """A document's place in the random order of an epoch, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.col("mix_epoch"), F.lit(seed)), 1)


def _join_leaves(rows: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    renamed = leaves.select(*[F.col(n).alias(f"{n}_") if n in names else F.col(n) for n in leaves.columns])
    same = _all([F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names])
    return rows.join(F.broadcast(renamed), same).drop(*[f"{n}_" for n in names])


def _ends(draws: DataFrame, names: list[str], seed: int) -> DataFrame:
    """Key of the document that reaches the budget, for each leaf and epoch that has enough."""
    leaf = [*names, "mix_epoch"]
    keyed = draws.withColumn("_key", _order_key(F.col("_id"), seed))
    keyed = keyed.withColumn("_slice", F.shiftright("_key", 63 - SLICE_BITS))
    slices = keyed.groupBy(*leaf, "_budget", "_slice").agg(F.sum("_tokens").alias("_held"))
    upto = F.sum("_held").over(Window.partitionBy(*leaf).orderBy("_slice"))  # at most 2**SLICE_BITS rows a leaf
    slices = slices.withColumn("_before", upto - F.col("_held"))
    cut = slices.where((F.col("_before") < F.col("_budget")) & (F.col("_before") + F.col("_held") >= F.col("_budget")))
    cut = cut.select(*[F.col(n).alias(f"{n}_") for n in leaf], F.col("_slice").alias("_cut"), "_before")
    same = _all([*[F.col(n).eqNullSafe(F.col(f"{n}_")) for n in leaf], F.col("_slice") == F.col("_cut")])
    running = F.col("_before") + F.sum("_tokens").over(Window.partitionBy(*leaf).orderBy("_key"))
    inside = keyed.join(F.broadcast(cut), same).select(*leaf, "_key", "_budget", running.alias("_upto"))
    return inside.where(F.col("_upto") >= F.col("_budget")).groupBy(*leaf).agg(F.min("_key").alias("_end"))


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions)
