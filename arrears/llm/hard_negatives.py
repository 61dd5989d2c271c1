"""Hard negatives: rows of another label that score nearly as high as a positive.

Candidates are laid out once along a Hilbert curve, in Parquet blocks of rows
that lie close together, and each block's smallest and largest entry per
dimension and its range of labels are noted as its zone. An inner product with
any row of a block lies between bounds that follow from the zone alone, so an
anchor only reads the blocks whose bounds meet the range of scores it looks
for, its window.

Anchors are compared in groups of bounded size. A group first looks for its
positives, whose scores then set the windows for negatives. Scores are whole
numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.shared_tables import new_path, saved
from arrears.llm.vectors import filled, matrix
from arrears.operators.numbering import number_rows

BLOCK_ROWS = 4096  # rows of a block, more only where there would be over MAX_BLOCKS of them
MAX_BLOCKS = 4096
GROUP = 8192  # anchors compared at once
CURVE_DIMS, CURVE_BITS = 8, 7
_CELLS = 2_000_000  # scores held at once in a task
_LOWEST, _HIGHEST = -(2**62), 2**62  # beyond every score
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (entries below ``2**bits``) on the Hilbert curve through their grid."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the curve's turns, coarse ones first
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            flip = axis >> bit & 1 == 1
            swapped = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turn) >> bit & 1
    return index


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exact; as doubles where these are exact, too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return a.astype(float) @ b.astype(float).T
    return a @ b.T


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with anything inside each box from ``low`` to ``high``."""
    up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
    low, high = low.astype(float).T, high.astype(float).T
    least, greatest = up @ low + down @ high, up @ high + down @ low
    slack = 1 + 1e-12 * np.maximum(np.abs(least), np.abs(greatest))  # for rounding
    return least - slack, greatest + slack


def _first_of_each(ordered: np.ndarray, k: int) -> np.ndarray:
    """Mask of the first ``k`` of each run of equal values."""
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered) < k


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.RecordBatch, size: int) -> Rows:
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("x"), size))

    def __getitem__(self, at: np.ndarray) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])

    def without_spare_copies(self, k: int) -> Rows:
        """Leave out rows that ``k`` others of the same vector and label precede by id: they are never among the first."""
        if not len(self.ids) or not self.vectors.shape[1]:
            return self
        same = np.unique(self.vectors, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((self.ids, self.labels, same))
        start = np.append(True, (np.diff(same[order]) != 0) | (np.diff(self.labels[order]) != 0))
        return self[order[_first_of_each(np.cumsum(start), k)]]


@dataclass
class Search:
    """Anchors and, for each, windows of scores in which the first ``k`` rows are wanted."""

    anchors: Rows
    low: np.ndarray  # anchors x windows
    high: np.ndarray
    same_label: bool
    k: int

    def reaches(self, low: np.ndarray, high: np.ndarray, labels_from: np.ndarray, labels_to: np.ndarray) -> np.ndarray:
        """For each anchor and zone, whether a row of the zone can lie in one of the anchor's windows."""
        least, greatest = score_bounds(self.anchors.vectors, low, high)
        label = self.anchors.labels[:, None]
        if self.same_label:
            possible = (labels_from <= label) & (label <= labels_to)
        else:
            possible = (labels_from != label) | (label != labels_to)
        meets = np.zeros(possible.shape, bool)
        for w in range(self.low.shape[1]):
            lowest, highest = self.low[:, w, None], self.high[:, w, None]
            meets |= (lowest <= highest) & (least <= highest) & (greatest >= lowest)
        return possible & meets

    def _in_windows(self, at: np.ndarray, rows: Rows) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, window, score, id) of the first rows for the anchors ``at``."""
        scores = inner_products(self.anchors.vectors[at], rows.vectors)
        wanted = self.anchors.labels[at, None] == rows.labels
        if self.same_label:
            wanted &= self.anchors.ids[at, None] != rows.ids
        else:
            wanted = ~wanted
        wanted &= (scores >= self.low[at].min(axis=1, keepdims=True)) & (scores <= self.high[at].max(axis=1, keepdims=True))
        i, j = np.nonzero(wanted)
        score = scores[i, j].astype(np.int64)
        order = np.lexsort((rows.ids[j], -score, i))
        anchor, score, ids = at[i[order]], score[order], rows.ids[j[order]]
        for w in range(self.low.shape[1]):
            inside = np.flatnonzero((score >= self.low[anchor, w]) & (score <= self.high[anchor, w]))
            first = inside[_first_of_each(anchor[inside], self.k)]
            yield anchor[first], np.full(len(first), w), score[first], ids[first]

    def run(self, candidates: DataFrame, zones: Zones) -> DataFrame:
        """(anchor, window, place, score, id): the first ``k`` rows in every window, anchors by their position."""
        size = self.anchors.vectors.shape[1]
        blocks = zones.blocks[self.reaches(zones.low, zones.high, zones.labels_from, zones.labels_to).any(axis=0)]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = Rows.of(batch, size).without_spare_copies(self.k + 1)
                if not len(rows.ids):
                    continue
                v, labels = rows.vectors, rows.labels
                zone = (v.min(axis=0)[None], v.max(axis=0)[None], labels.min()[None], labels.max()[None])
                near = np.flatnonzero(self.reaches(*zone)[:, 0])
                step = max(1, _CELLS // len(rows.ids))
                for start in range(0, len(near), step):
                    for found in self._in_windows(near[start : start + step], rows):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor", "window", "score", "id"])

        near = candidates.where(F.col("block").isin(blocks.tolist())).select("id", "label", "x")
        found = near.mapInArrow(scan, "anchor long, window long, score long, id long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.k)


@dataclass
class Zones:
    """Per block, the range of each dimension and of the labels. At most ``MAX_BLOCKS`` blocks."""

    blocks: np.ndarray
    low: np.ndarray
    high: np.ndarray
    labels_from: np.ndarray
    labels_to: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame, size: int) -> Zones:
        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = batch.column("block").to_numpy()
                values = np.column_stack([matrix(batch.column("x"), size), batch.column("label").to_numpy()])
                for block in np.unique(blocks):
                    own = values[blocks == block]
                    columns = [np.full(size + 1, block), np.arange(size + 1), own.min(axis=0), own.max(axis=0)]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["block", "dim", "low", "high"])

        found = candidates.select("block", "label", "x").mapInArrow(ranges, "block long, dim long, low long, high long")
        table = found.groupBy("block", "dim").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow().sort_by([("block", "ascending"), ("dim", "ascending")])
        low, high = (table.column(name).to_numpy().reshape(-1, size + 1) for name in ("low", "high"))
        return cls(table.column("block").to_numpy()[:: size + 1], low[:, :-1], high[:, :-1], low[:, -1], high[:, -1])


def _curve(rows: DataFrame, size: int) -> Column:
    """Position on the Hilbert curve through the dimensions in which the rows differ most."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size).astype(float)
            columns = [np.arange(size), np.full(size, float(len(x))), x.sum(axis=0), (x**2).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dim", "n", "total", "squares"])

    sums = rows.select("x").mapInArrow(moments, "dim long, n double, total double, squares double")
    table = sums.groupBy("dim").agg(F.sum("n"), F.sum("total"), F.sum("squares")).toPandas().to_numpy()  # one row per dimension
    dims, n, total, squares = table[np.argsort(table[:, 0])].T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    chosen = np.argsort(-spread, kind="stable")[:CURVE_DIMS]
    start, width = (mean - 2 * spread)[chosen], np.maximum(4 * spread[chosen], 1)

    @F.pandas_udf("long")
    def position(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int64")
        x = np.stack(vectors.to_numpy())[:, chosen]
        cells = np.clip((x - start) / width * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1)
        return pd.Series(hilbert_index(cells.astype(np.int64), CURVE_BITS))

    return position("x")


def _with_floor(rows: DataFrame, size: int, k: int) -> DataFrame:
    """Anchors with a score that their first ``k`` positives reach, taken from the rows beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(batch.column("anchor"))
            if not len(own):
                continue
            rows, anchors = Rows.of(batch, size), Rows.of(own, size)
            floors = np.full(len(own), _LOWEST)
            step = max(1, _CELLS // len(batch))
            for at in range(0, len(own) if len(batch) >= k else 0, step):
                some = anchors[np.arange(at, min(at + step, len(own)))]
                other = (some.labels[:, None] == rows.labels) & (some.ids[:, None] != rows.ids)
                scores = np.where(other, inner_products(some.vectors, rows.vectors), _LOWEST)
                floors[at : at + step] = np.partition(scores, -k, axis=1)[:, -k]
            columns = [own.column(name) for name in ("id", "label", "block", "x")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(floors)], ["id", "label", "block", "x", "floor"])

    return rows.mapInArrow(run, "id long, label long, block int, x array<long>, floor long")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "x",
    group: int = GROUP,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    ``vector_col`` holds whole numbers (array<long>); a score is the inner
    product with the anchor. An anchor's positives are its ``positives``
    highest scores of the same label. Of the rows of other labels whose score
    lies between ``least_percent`` and ``most_percent`` of the positive's, the
    ``negatives`` highest are returned. Ties go to the smaller id, and fewer
    rows are returned where fewer exist.

    Rows with a NULL id, label or vector, a NULL entry, or a score with
    themselves beyond 2**62 take no part. Shorter vectors count as filled up
    with zeros. Rows repeated as a whole count once. Different rows should
    have different ids: a row is never paired with one of its own id.
    """
    spark = df.sparkSession
    x = F.col(vector_col)
    length = F.aggregate(x, F.lit(0.0), lambda total, entry: total + entry.cast("double") * entry)
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("anchor"), x.alias("x"), length.alias("length"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND length < 4611686018427387904D")
    n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not size:
        return spark.createDataFrame([], _RESULT)
    rows = saved(rows.select("id", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"), filled(F.col("x"), size).alias("x")), "vectors")

    blocks = min(MAX_BLOCKS, -(-n // block_rows))
    laid_out = rows.withColumn("curve", _curve(rows, size)).repartitionByRange(blocks, "label", "curve", "id").distinct()
    candidates = saved(laid_out.drop("curve").withColumn("block", F.spark_partition_id()), "candidates", "block")
    zones = Zones.of(candidates, size)
    anchors = number_rows(_with_floor(candidates, size, positives), [F.col("block"), F.col("id")], "number")
    total = anchors.count()

    out = new_path(spark, "hard-negatives")
    for first in range(1, total + 1, group):
        table = anchors.where(F.col("number").between(first, first + group - 1)).toArrow().sort_by("number")
        batch = table.combine_chunks().to_batches()[0]
        own = Rows.of(batch, size)
        floor = batch.column("floor").to_numpy()[:, None]
        found = Search(own, floor, np.full_like(floor, _HIGHEST), True, positives).run(candidates, zones).toPandas()
        ids, scores = (np.zeros((len(own.ids), positives), np.int64) for _ in range(2))
        low, high = np.ones_like(scores), np.zeros_like(scores)  # a window without a positive is empty
        at = found["anchor"].to_numpy(), found["place"].to_numpy() - 1
        ids[at], scores[at] = found["id"], found["score"]
        low[at], high[at] = -(-scores[at] * least_percent // 100), scores[at] * most_percent // 100
        near = Search(own, low, high, False, negatives).run(candidates, zones)

        pairs = pa.table(
            {
                "anchor": np.repeat(np.arange(len(ids)), positives),
                "window": np.tile(np.arange(positives), len(ids)),
                "anchor_id": np.repeat(own.ids, positives),
                "positive_id": ids.ravel(),
                "positive_score": scores.ravel(),
            }
        )
        named = near.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"])  # at most group x positives rows
        named.select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.schema(_RESULT).parquet(out) if total else spark.createDataFrame([], _RESULT)
