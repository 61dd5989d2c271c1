"""Near-duplicate groups by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other are linked and a group is
everything reachable over links. Splitting the 64 bits into ``m`` blocks
leaves at least ``m - max_bits`` blocks equal in any linked pair, so pairs
are looked for only among fingerprints that agree on one choice of that many
blocks; no link is missed. The number of blocks follows the number of
fingerprints so that chance meetings stay rare at any size.

Equal fingerprints are merged first, so thousands of copies count once. A
block value shared by two fingerprints is checked with column expressions.
Busier ones are dealt into bounded pieces whose pairs of pieces are compared
in numpy, and each comparison returns only links that join its fingerprints
into their groups (a spanning forest), never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arrears.llm.shared_tables import saved
from arrears.operators.components import component_labels

PIECE = 1024  # fingerprints of one piece of a busy block value
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ROWS = 255  # fingerprints whose bits can be added up in one byte each


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    A bit is set when over half of the shingles' XXH64 hashes (seed 42) have
    it set. A text of fewer words than ``shingle`` is one shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, starts[width:])], np.uint64)
    count = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _ROWS * 64):
        part = hashes[i : i + _ROWS * 64]
        bits = np.zeros((-(-len(part) // _ROWS) * _ROWS, 64), np.uint8)
        bits[: len(part)] = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        sums = bits.view(np.uint64).reshape(-1, _ROWS, 8).sum(axis=1)
        count += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a string column as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def block_masks(max_bits: int, fingerprints: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under one of them.

    Takes the fewest blocks for which a fingerprint meets at most a few
    others by chance over all masks together.
    """
    for blocks in range(max_bits + 1, 65):
        equal = blocks - max_bits
        if comb(blocks, equal) * fingerprints <= 4 * 2 ** (64 * equal // blocks):
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(parts, equal))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join ``values`` into the groups their close pairs form."""
    links, left = [], values.view(np.uint64)
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            frontier.extend(left[near])
            links.extend((at, other) for other in left[near])
            left = left[~near]
    return links


def _links_of_groups(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for group in batch["members"] for pair in spanning_links(np.unique(group), max_bits)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["u", "v"])

    return run


def fingerprint_links(prints: DataFrame, max_bits: int, piece: int = PIECE) -> DataFrame:
    """(u, v) links that connect the distinct fingerprints ``prints.fp`` into their groups."""
    masks = block_masks(max_bits, prints.count())
    fp = F.col("fp")
    keys = prints.select("fp", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in masks])).alias("part", "bits"))
    met = keys.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("u"), F.max("fp").alias("v"))
    met = saved(met.where("n > 1"), "simhash-blocks")
    pairs = met.where(F.col("n") == 2).select("u", "v").where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)

    busy = met.where(F.col("n") > 2).select("part", "bits", F.ceil(F.col("n") / piece).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    dealt = (
        keys.join(busy, ["part", "bits"])
        .select("part", "bits", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select("part", "bits", "fp", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    groups = dealt.groupBy("part", "bits", "a", "b").agg(F.collect_list("fp").alias("members")).select("members")
    crowded = groups.mapInPandas(_links_of_groups(max_bits), "u long, v long")
    return pairs.unionByName(crowded)


def near_duplicate_groups(docs: DataFrame, *, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fp`` and ``component_id``, the smallest id in its group.

    NULL, empty and blank texts have fingerprint 0 and are linked like any
    other. Documents with a NULL id are grouped but never name a group.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    prints = saved(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fp")), "simhash-prints")
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    links = fingerprint_links(distinct.select("fp"), max_bits)
    labels = component_labels(links).select(F.col("node").alias("fp"), "component")
    members = distinct.join(labels, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    # Joined from tables, a group or a text that many rows share can be split over tasks.
    members = saved(members, "simhash-members")
    named = saved(members.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-groups")
    groups = saved(members.join(named, "component").select("fp", "component_id"), "simhash-names")
    return prints.join(groups, "fp").select(id_col, "fp", "component_id")


def without_near_copies(docs: DataFrame, *, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, all columns unchanged.

    Rows with a NULL id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle=shingle, max_bits=max_bits, id_col=id_col, text_col=text_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(copies, F.col(id_col) == F.col("_copy"), "left_anti")
