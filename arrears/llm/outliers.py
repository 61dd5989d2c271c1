"""Quality rules: robust multivariate outliers among text statistics.

Clean text of one language and source has much the same word length, letter
case, punctuation and repetition. For each language and source the minimum
covariance determinant estimate finds the centre and spread of the tightest
three quarters of its documents, so that junk can't widen the bounds it is
judged by. Documents beyond the 99 % point of the Mahalanobis distance are
rejected, as are those that fail two plain rules.

The estimate starts from each group's quartiles and medians, and the start that
ends with the smallest determinant counts. It reads every document. One
concentration step measures distances from the last estimate and adds up moments by group and distance class, so
groups of any size are combined before the shuffle and only a few hundred
rows a group reach the task that forms the next estimate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved
from arrears.llm.text_stats import text_stats

# Statistic and its least standard deviation, below which differences don't matter.
MEASURES = {"word_length": 0.2, "symbols": 0.02, "capitals": 0.02, "marks": 0.02, "repeated_words": 0.1, "repeated_lines": 0.1}
CORE = 0.75  # share of a group that the estimate rests on
CONSISTENCY = 1.36  # makes the core's covariance that of a whole normal sample, for 6 measures
LIMIT = 16.81  # 99 % point of chi-square with 6 degrees of freedom
STEPS = 6
STARTS = (0.5, 0.25, 0.75)  # quantiles of the measures from which an estimate starts
MIN_WORDS, MAX_REPEATED = 50, 50
_ESTIMATE = "grp string, start int, centre array<double>, inverse array<double>, determinant double"
_PAIRS = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1)]


def _measured() -> dict[str, Column]:
    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return {
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "marks": per("n_marks", "word_chars"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``inverse``."""
    off = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(len(MEASURES))]
    terms = [(1 if i == j else 2) * F.get("inverse", F.lit(n)) * off[i] * off[j] for n, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def core_estimate(classes: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a group's nearest classes that hold ``CORE`` of its documents."""
    classes = classes.sort_values("class")
    upto = classes["n"].cumsum()
    inside = classes[(upto - classes["n"]) < CORE * classes["n"].sum()]
    n = inside["n"].sum()
    centre = np.sum(np.stack(inside["sums"]), axis=0) / n
    products = np.sum(np.stack(inside["products"]), axis=0) / n
    cov = np.diag(np.square(list(MEASURES.values())))
    for value, (i, j) in zip(products, _PAIRS):
        spread = CONSISTENCY * (value - centre[i] * centre[j])
        cov[i, j] += spread
        cov[j, i] = cov[i, j]
    inverse = np.linalg.inv(cov)
    own = classes.iloc[0]
    return pd.DataFrame(
        {
            "grp": [own["grp"]],
            "start": [own["start"]],
            "centre": [centre],
            "inverse": [np.array([inverse[p] for p in _PAIRS])],
            "determinant": [np.linalg.det(cov)],
        }
    )


def _next_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    nearest_first = F.floor(F.log2(_distance() + 1e-3) * 8).cast("int")
    x = [F.get("x", F.lit(i)) for i in range(len(MEASURES))]
    classes = (
        rows.join(estimate, "grp")
        .groupBy("grp", "start", nearest_first.alias("class"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
            *[F.sum(x[i] * x[j]).alias(f"p{n}") for n, (i, j) in enumerate(_PAIRS)],
        )
        .select(
            "grp", "start", "class", "n",
            F.array(*[f"s{i}" for i in range(len(x))]).alias("sums"),
            F.array(*[f"p{n}" for n in range(len(_PAIRS))]).alias("products"),
        )
    )
    return saved(classes.groupBy("grp", "start").applyInPandas(core_estimate, _ESTIMATE), "outlier-estimate")


def quality_rules(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """One row per document: id, text statistics, base_failed, distance and kept.

    ``base_failed`` marks texts under ``MIN_WORDS`` words and those with over
    ``MAX_REPEATED`` percent of their words in repeated three-word windows.
    They don't count in the estimates and have no distance. NULL group values
    form a group of their own; in groups of a few documents the least
    deviations alone set the bounds. Repeated rows count as often as they occur.
    """
    group = F.to_json(F.struct(*[F.col(c) for c in group_cols]), {"ignoreNullFields": "false"})
    stats = docs.select(F.col(id_col), group.alias("grp"), text_stats(F.col(text_col)).alias("s")).select(id_col, "grp", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    stats = saved(stats.withColumn("base_failed", failed), "outlier-stats")

    judged = stats.where(~F.col("base_failed")).select("grp", "n_words", *[c.alias(n) for n, c in _measured().items()])
    quantiles = judged.groupBy("grp").agg(*[F.percentile_approx(m, list(STARTS), 1000).alias(m) for m in MEASURES])
    centres = F.array(*[F.array(*[F.get(m, F.lit(i)) for m in MEASURES]) for i in range(len(STARTS))])
    loose = [1 / MEASURES[m] ** 2 if i == j else 0.0 for i, j in _PAIRS for m in [list(MEASURES)[i]]]
    started = saved(quantiles.select("grp", centres.alias("centres")), "outlier-start")
    estimate = started.select("grp", F.posexplode("centres").alias("start", "centre"), F.array(*map(F.lit, loose)).alias("inverse"))

    # Statistics of short texts scatter more; drawing them in by their length evens that out.
    steady = F.sqrt(F.col("n_words") / (F.col("n_words") + 100))
    vectors = F.array(*[F.get("middle", F.lit(i)) + (c - F.get("middle", F.lit(i))) * steady for i, c in enumerate(_measured().values())])
    middles = started.select("grp", F.get("centres", F.lit(0)).alias("middle"))
    rows = stats.join(middles, "grp", "left").withColumn("x", vectors).drop("middle")
    for _ in range(STEPS):
        estimate = _next_estimate(rows.where(~F.col("base_failed")).select("grp", "x"), estimate)
    tightest = estimate.groupBy("grp").agg(F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start")).alias("best"))
    # A table of one row per group is sent to the documents; those of a large group stay where they are.
    tightest = saved(tightest.select("grp", "best.*"), "outlier-bounds")
    measured = rows.join(tightest, "grp", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    return measured.withColumn("kept", kept).drop("grp", "x", "centre", "inverse")
