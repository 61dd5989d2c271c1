"""Quality classifier made of readable rules over text statistics.

Small regression trees, each grown on what the ones before left unexplained,
propose rules: every path from a root is a conjunction of bounds on
statistics. A lasso logistic regression then keeps the few rules that matter,
with its penalty chosen on held-back rows. The result is a sum of weighted
conditions, which is compiled into one Spark column expression.

Trees and weights are fitted on at most ``MAX_ROWS`` labelled documents,
drawn by a hash of their ids. Everything else reads the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.text_stats import text_stats

MAX_ROWS = 12_000
TREES, DEPTH, CUTS = 30, 3, 24
PENALTIES = (0.02, 0.01, 0.005, 0.002, 0.001)

Bound = tuple[str, bool, float]  # statistic, whether at most (or over), limit
Rule = tuple[Bound, ...]


def features(stats: str) -> dict[str, Column]:
    """Shares and means from the struct column ``stats`` of text statistics; 0 for texts without words."""

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{stats}.{part}"), F.col(f"{stats}.{whole}")), F.lit(0.0)).cast("double")

    return {
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "marks": per("n_marks", "word_chars"),
        "digits": per("n_digits", "word_chars"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "line_length": per("n_words", "n_lines"),
        "length": F.log1p(F.col(f"{stats}.n_words")).cast("double"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, columns: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over feature columns."""

        def holds(rule: Rule) -> Column:
            return reduce(and_, [columns[f] <= limit if at_most else columns[f] > limit for f, at_most, limit in rule])

        terms = [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def tightest(rule: Rule) -> Rule:
    """The rule without bounds that a narrower one of the same kind implies."""
    bounds: dict[tuple[str, bool], float] = {}
    for name, at_most, limit in rule:
        bounds[name, at_most] = (min if at_most else max)(limit, bounds.get((name, at_most), limit))
    return tuple(sorted((name, at_most, limit) for (name, at_most), limit in bounds.items()))


def tree_rules(values: np.ndarray, target: np.ndarray, names: list[str], seed: int = 0) -> list[Rule]:
    """Rules of ``TREES`` boosted regression trees, each on a random half of the rows."""
    cuts = [(f, t) for f in range(len(names)) for t in np.unique(np.quantile(values[:, f], np.linspace(0, 1, CUTS + 2)[1:-1]))]
    below = np.stack([values[:, f] <= t for f, t in cuts], axis=1).astype(np.float32)
    chance, found = np.random.default_rng(seed), {}
    left = target - target.mean()

    def grow(rows: np.ndarray, path: Rule, fit: np.ndarray) -> None:
        inside = rows.astype(np.float32)
        n, total = inside.sum(), float((left * inside).sum())
        low_n, low = inside @ below, (left * inside).astype(np.float32) @ below
        allowed = (low_n >= 10) & (n - low_n >= 10)
        if len(path) == DEPTH or not allowed.any():
            fit[rows] = total / max(n, 1)
            return
        gain = np.where(allowed, low**2 / np.maximum(low_n, 1) + (total - low) ** 2 / np.maximum(n - low_n, 1), -np.inf)
        best = int(gain.argmax())
        name, limit = names[cuts[best][0]], float(cuts[best][1])
        for at_most in (True, False):
            rule = (*path, (name, at_most, limit))
            found.setdefault(tightest(rule), None)
            grow(rows & ((below[:, best] > 0) == at_most), rule, fit)

    for _ in range(TREES if cuts else 0):
        fit = np.zeros(len(target))
        grow(chance.random(len(target)) < 0.5, (), fit)
        left = left - 0.3 * fit
    return list(found)


def rule_matrix(rules: list[Rule], values: np.ndarray, names: list[str]) -> np.ndarray:
    at = {name: i for i, name in enumerate(names)}
    held = [reduce(and_, [(values[:, at[f]] <= t) == at_most for f, at_most, t in rule]) for rule in rules]
    return np.stack(held, axis=1).astype(np.float32) if held else np.zeros((len(values), 0), np.float32)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, start: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights (intercept last, not penalised) by accelerated proximal gradient descent."""
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    size = 4 * len(x) / max(np.linalg.norm(x1, 2) ** 2, 1e-9)
    weights = ahead = start
    for i in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30)))
        moved = ahead - size * (x1.T @ (chance - y)) / len(x)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - size * penalty, 0)
        ahead, weights = moved + i / (i + 3) * (moved - weights), moved
    return weights


def fit_rules(values: np.ndarray, labels: np.ndarray, names: list[str]) -> RuleModel:
    """Fit the ensemble. Without both labels the score is the smoothed share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return RuleModel(prior, ())
    held = np.arange(len(labels)) % 5 == 0
    rules = tree_rules(values[~held], labels[~held].astype(float), names)
    x = rule_matrix(rules, values, names)
    weights, best, least = np.append(np.zeros(len(rules)), prior), None, np.inf
    for penalty in PENALTIES:
        weights = lasso_logistic(x[~held], labels[~held], penalty, weights)
        z = np.clip(x[held] @ weights[:-1] + weights[-1], -30, 30)
        loss = float(np.mean(np.log1p(np.exp(z)) - labels[held] * z)) if held.any() else 0.0
        if loss < least - 1e-4:
            best, least = weights, loss
    best = weights if best is None else best
    return RuleModel(float(best[-1]), tuple((r, float(w)) for r, w in zip(rules, best) if w))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> RuleModel:
    """Fit on up to ``MAX_ROWS`` of ``labels``; NULL labels and labels without a document are left out."""
    drawn = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    drawn = drawn.orderBy(F.xxhash64("_id"), "_id").limit(MAX_ROWS)
    known = docs.join(F.broadcast(drawn), F.col(id_col) == F.col("_id")).select("_label", text_stats(F.col(text_col)).alias("_stats"))
    columns = features("_stats")
    rows = np.array(known.select("_label", *columns.values()).limit(2 * MAX_ROWS).collect(), float).reshape(-1, len(columns) + 1)
    rows = rows[np.lexsort(rows.T)]  # the same model whatever order the rows arrive in
    rows = rows[np.random.default_rng(0).permutation(len(rows))]
    return fit_rules(rows[:, 1:], rows[:, 0], list(columns))


def scored(docs: DataFrame, model: RuleModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 of each whole text; NULL and empty texts have one too."""
    described = docs.withColumn("_stats", text_stats(F.col(text_col)))
    return described.withColumn(score_col, model.score(features("_stats"))).drop("_stats")
