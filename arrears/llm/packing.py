"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised where they are read and become pieces of at most one
sequence; only the pieces' lengths travel. Full pieces are sequences of their
own. The others are dealt at random into groups of bounded size and packed by
best-fit. Where that needs more sequences than a group's tokens fill, a
grouping genetic algorithm goes on, on several islands that are tasks of their
own:

- an island starts from that packing and from best-fit over shuffled pieces;
- crossover injects the well-filled sequences of one parent into the other,
  removes sequences that hold a piece twice, and best-fits displaced pieces;
- after each epoch the islands' solutions are saved, and every island receives
  its neighbour's best.

The sequences a group leaves open are packed once more, in ever fewer groups,
until one group holds what is left.
"""

from __future__ import annotations

import random
import re
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

LENGTH = 2048
GROUP = 4096  # pieces that one group packs together
ISLANDS, EPOCHS, CROSSOVERS = 3, 3, 4
POPULATION = 3  # solutions that an island keeps
END = 0  # id that closes each document
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")  # runs that could exhaust the splitting pattern's stack


@cache
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks; the end-of-text mark takes the id after the last."""
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """A text's ids. Very long runs of white space are encoded apart, as the one piece the pattern makes of them."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last character of a run belongs to the word after it.
        last = run.end() == len(text) or text.startswith(_END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def pieces_of(text: str | None, encoding: tiktoken.Encoding, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, ids_crc32) of a text's ids and the closing id; the first piece takes the remainder."""
    ids = np.array([*token_ids(text or "", encoding), END], "<u4")
    first = len(ids) % length or length
    cuts = [0, *range(first, len(ids) + 1, length)]
    return [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def tokenised_pieces(text: Column, ranks_file: str, length: int = LENGTH) -> Column:
    """Array of (piece, start, length, ids_crc32) structs for a string column."""

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(texts: pd.Series) -> pd.Series:
        fields = ("piece", "start", "length", "ids_crc32")
        return pd.Series([[dict(zip(fields, p)) for p in pieces_of(t, encoder(ranks_file), length)] for t in texts])

    return cut(text)


class Packing:
    """Sequences of piece numbers, with open ones ordered by the room they have left."""

    def __init__(self, sizes: list[int], length: int) -> None:
        self.sizes, self.length = sizes, length
        self.bins: dict[int, list[int]] = {}
        self.room: list[tuple[int, int]] = []
        self.next = 0

    @classmethod
    def of(cls, sizes: list[int], length: int, bins: Iterable[int]) -> Packing:
        """The packing that puts each piece into the sequence given for it."""
        packing, members = cls(sizes, length), defaultdict(list)
        for piece, b in enumerate(bins):
            members[b].append(piece)
        for pieces in members.values():
            packing.add_bin(pieces)
        return packing

    def bin_of_pieces(self) -> list[int]:
        found = [0] * len(self.sizes)
        for b, pieces in self.bins.items():
            for piece in pieces:
                found[piece] = b
        return found

    def excess(self) -> int:
        """Sequences beyond those that the tokens fill."""
        return len(self.bins) + sum(self.sizes) // -self.length

    def add_bin(self, pieces: list[int]) -> None:
        self.bins[self.next] = pieces
        insort(self.room, (self.length - sum(self.sizes[p] for p in pieces), self.next))
        self.next += 1

    def best_fit(self, pieces: Iterable[int]) -> None:
        """Put each piece, longest first, where it leaves the least room."""
        for piece in sorted(pieces, key=self.sizes.__getitem__, reverse=True):
            at = bisect_left(self.room, (self.sizes[piece], -1))
            if at == len(self.room):
                self.add_bin([piece])
            else:
                room, chosen = self.room.pop(at)
                self.bins[chosen].append(piece)
                insort(self.room, (room - self.sizes[piece], chosen))

    def fill(self) -> tuple[int, float]:
        """Order of merit: few sequences, then unevenly filled ones, which leave room to close more."""
        return -len(self.bins), sum((self.length - room) ** 2 for room, _ in self.room)

    def crossover(self, other: Packing, chance: random.Random) -> Packing:
        """A child of this packing with about half of the other's best-filled sequences."""
        full = [b for _, b in other.room[: max(1, len(other.room) * 3 // 4)]]
        injected = [other.bins[b] for b in full if chance.random() < 0.6]
        taken = {p for pieces in injected for p in pieces}
        child, displaced = Packing(self.sizes, self.length), []
        for pieces in self.bins.values():
            if taken.isdisjoint(pieces):
                child.add_bin(pieces[:])
            else:
                displaced.extend(p for p in pieces if p not in taken)
        for pieces in injected:
            child.add_bin(pieces[:])
        # Opening the emptiest sequence gives the displaced pieces a chance to close it.
        if child.room:
            displaced.extend(child.bins.pop(child.room.pop()[1]))
        child.best_fit(displaced)
        return child


def _best_fit(length: int):
    def run(pieces: pa.Table) -> pa.Table:
        sizes = pieces.sort_by("row")["length"].to_pylist()
        packing = Packing(sizes, length)
        packing.best_fit(range(len(sizes)))
        placed = pieces.sort_by("row").append_column("bin", pa.array(packing.bin_of_pieces(), pa.int32()))
        return placed.append_column("excess", pa.array([packing.excess()] * len(sizes), pa.int32()))

    return run


def _shuffled_start(sizes: list[int], length: int, chance: random.Random) -> Packing:
    """Best-fit in which a random eighth of the pieces comes last."""
    packing, order = Packing(sizes, length), list(range(len(sizes)))
    chance.shuffle(order)
    packing.best_fit(order[len(order) // 8 :])
    packing.best_fit(order[: len(order) // 8])
    return packing


def _island_epoch(length: int, epoch: int):
    """One island's crossovers; its solutions stand in ``bins``, best last, beside the ``guest`` of its neighbour."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        own, guest = rows[~rows["guest"]], rows[rows["guest"]]
        sizes = own["length"].tolist()
        chance = random.Random(f"{own['row'].iloc[0]} {own['island'].iloc[0]} {epoch}")
        solutions = [Packing.of(sizes, length, bins) for bins in zip(*own["bins"])]
        while len(solutions) < POPULATION:
            solutions.append(_shuffled_start(sizes, length, chance))
        if len(guest):
            solutions[0] = Packing.of(sizes, length, [bins[-1] for bins in guest["bins"]])
        solutions.sort(key=Packing.fill)
        for _ in range(CROSSOVERS):
            if solutions[-1].excess() == 0:
                break
            a, b = chance.sample(solutions, 2)
            solutions = sorted([*solutions, a.crossover(b, chance)], key=Packing.fill)[-POPULATION:]
        bins = list(map(list, zip(*[s.bin_of_pieces() for s in solutions])))
        n, unevenness = solutions[-1].fill()
        return own.assign(bins=bins, sequences=-n, unevenness=float(unevenness))

    return run


def _evolved(pieces: DataFrame, length: int) -> DataFrame:
    """(row, bin) of each group's best solution after all epochs; ``pieces`` has group, row, length and a first ``bin``."""
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "group long, row long, length long, island int, bins array<int>, guest boolean, sequences int, unevenness double"
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = pieces.select("group", "row", "length", islands, F.array("bin").alias("bins"), F.lit(False).alias("guest"))
    for epoch in range(EPOCHS):
        # A fixed number of partitions keeps small islands from being merged into one task.
        spread = state.repartition(tasks, "group", "island").groupBy("group", "island")
        done = saved(spread.applyInPandas(_island_epoch(length, epoch), schema), "packing-islands")
        solutions = done.drop("sequences", "unevenness")
        guests = solutions.withColumns({"island": (F.col("island") + 1) % ISLANDS, "guest": F.lit(True), "bins": F.slice("bins", -1, 1)})
        state = solutions.unionByName(guests)
    merit = F.struct("sequences", -F.col("unevenness"), "island")
    best = done.groupBy("group").agg(F.min_by("island", merit).alias("island"))
    return done.join(best, ["group", "island"]).select("row", F.element_at("bins", -1).alias("bin"))


def packed_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``bin`` to pieces with ``group``, ``row`` and ``length``: their sequence within the group."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    fitted = saved(pieces.groupBy("group").applyInArrow(_best_fit(length), f"{fields}, bin int, excess int"), "packing-fitted")
    hard = fitted.where("excess > 0").drop("excess")
    fitted = fitted.where("excess = 0").drop("excess")
    if hard.isEmpty():
        return fitted
    better = _evolved(hard.select("group", "row", "length", "bin"), length)
    return fitted.unionByName(hard.drop("bin").join(better, "row"))


def _placed(packed: DataFrame) -> DataFrame:
    """Name each sequence by its first row, give pieces their offsets and mark each group's emptiest sequence as open."""
    sequence = Window.partitionBy("group", "bin")
    upto = sequence.orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = packed.select(
        "*",
        F.min("row").over(sequence).alias("sequence_id"),
        (F.sum("length").over(upto) - F.col("length")).alias("offset"),
        F.sum("length").over(sequence).alias("fill"),
    )
    fill = F.struct("fill", "sequence_id")
    return named.withColumn("open", fill == F.min(fill).over(Window.partitionBy("group"))).drop("group", "bin", "fill")


def pack_sequences(
    docs: DataFrame, ranks_file: str, *, length: int = LENGTH, group: int = GROUP, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its text's ids and ``END``. Only documents longer than a
    sequence are cut, into full pieces after a first one that takes the
    remainder. ``offset`` is the piece's first token in its sequence; pieces
    follow each other without gaps. NULL and empty texts are one closing id.
    Repeated rows and NULL ids are packed like any other.
    """
    cut = docs.select(F.col(id_col), tokenised_pieces(F.col(text_col), ranks_file, length).alias("cut"))
    # No array is empty; the outer form keeps Spark from tokenising once more to filter empty ones.
    rows = cut.select(id_col, F.inline_outer("cut")).withColumn("row", F.monotonically_increasing_id())
    pieces = saved(rows, "packing-pieces")
    whole = pieces.where(F.col("length") == length).select("*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    result, waiting = [whole], pieces.where(F.col("length") < length)
    while True:
        groups = -(-waiting.count() // group)
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(groups, 1))))
        packed = saved(_placed(packed_groups(dealt, length)), "packing-placed")
        if groups <= 1:
            result.append(packed.drop("open"))
            break
        result.append(packed.where(~F.col("open")).drop("open"))
        waiting = packed.where("open").select(*pieces.columns)
    everything = result[0]
    for more in result[1:]:
        everything = everything.unionByName(more)
    return everything.drop("row")
