"""Exact deduplication on an extendible-hash index kept in shared files.

Every text's whitespace-free form has a 64-bit key. A directory over the
leading key bits points at buckets. While some bucket holds more keys than its
capacity, the directory doubles and overfull buckets split on the next bit, so
buckets are contiguous key ranges of bounded load, however uneven the keys.

Every bucket has one owner task, which holds all records of its key range. It
merges the records of equal texts, chains different texts that share a key and
names the row of each text that stays. Texts are told apart by all bytes of
their SHA-256 digest, never by the key alone, so that the texts themselves
stay where they are.

Before records travel to their owners, each input task merges its own copies:
a text that a third of all rows repeat arrives as one record per input task.
The index is written bucket by bucket in key order, so that a later lookup
opens only the files of the buckets it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

CAPACITY = 1_000_000  # keys of one bucket
MAX_DEPTH = 18  # leading key bits of the largest directory: 2**18 slots, a few MB
_SPACE = "[\\x20\\x09-\\x0D]+"
_LAST_ID = 2**63 - 1


@dataclass(frozen=True)
class Index:
    """``entries``: id, key and digest per document; ``records``: one row per distinct text, with its place in its key's chain."""

    entries: DataFrame
    records: DataFrame


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, "")


def slot(key: Column, depth: int) -> Column:
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int = CAPACITY, max_depth: int = MAX_DEPTH) -> tuple[DataFrame, int]:
    """(directory, depth) over distinct ``keys.key``: one (slot, bucket) row per occupied slot.

    ``bucket`` is the first slot that the bucket covers. Doubling stops at
    ``max_depth``, which bounds the directory whatever the data.
    """
    loads = saved(keys.groupBy(slot(F.col("key"), max_depth).alias("fine")).agg(F.count(F.lit(1)).alias("n")), "exact-loads")

    def at(depth: int) -> DataFrame:
        return loads.groupBy(F.shiftright("fine", max_depth - depth).alias("slot")).agg(F.sum("n").alias("n"))

    depth = 0
    while depth < max_depth and not at(depth).where(F.col("n") > capacity).isEmpty():
        depth += 1
    # A bucket is the widest range around a slot that holds no more than the capacity.
    first_fitting = F.coalesce(
        *[
            F.when(F.sum("n").over(Window.partitionBy(F.shiftright("slot", depth - d))) <= capacity, F.lit(depth - d))
            for d in range(depth)
        ],
        F.lit(0),
    )
    sized = at(depth).withColumn("wide", first_fitting)
    return sized.select("slot", F.expr("shiftleft(shiftright(slot, wide), wide)").alias("bucket")), depth


def build_index(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    max_depth: int = MAX_DEPTH,
    key_bits: int = 64,
) -> Index:
    """Index ``docs`` by whole text. ``key_bits`` below 64 weakens the key, to exercise chains.

    Of equal texts the record names the row with the most code points, then
    the smallest id; ``keep_id`` is NULL only if every such row's id is.
    """
    text = F.col(text_col)
    norm = normalised(text)
    key = F.shiftleft(F.xxhash64(norm), 64 - key_bits)
    # One number orders the rows of a group, so that merging needs no sort.
    last, ids = F.lit(_LAST_ID).cast("decimal(19,0)"), F.lit(str(2**64)).cast("decimal(20,0)")
    place = last - F.coalesce(F.col(id_col), F.lit(_LAST_ID)).cast("decimal(19,0)")
    rank = (F.coalesce(F.length(text), F.lit(0)).cast("decimal(10,0)") * ids + place).cast("decimal(38,0)")
    entries = saved(
        docs.select(F.col(id_col).alias("id"), key.alias("key"), F.unhex(F.sha2(norm, 256)).alias("digest"), rank.alias("rank")), "exact-entries"
    )
    directory, depth = bucket_directory(entries.select("key").distinct(), capacity, max_depth)

    merged = [F.sum("n").alias("n"), F.max("rank").alias("rank")]
    text_keys = ["bucket", "key", "digest"]
    slots = entries.select("key", "digest", "rank", F.lit(1).cast("long").alias("n"), slot(F.col("key"), depth).alias("slot"), F.spark_partition_id().alias("task"))
    located = slots.join(F.broadcast(directory), "slot")  # at most 2**max_depth slots
    sent = located.groupBy(*text_keys, "task").agg(*merged)
    # From here on a bucket's records are in one task: merging and chaining move nothing.
    owned = sent.repartition("bucket").groupBy(*text_keys).agg(*merged)
    chained = owned.withColumn("link", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest")))
    keep_id = F.nullif((last - F.col("rank") % ids).cast("long"), F.lit(_LAST_ID))
    records = chained.select(*text_keys, "link", F.col("n").alias("group_size"), keep_id.alias("keep_id"))
    return Index(entries, saved(records, "exact-index"))


def exact_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **index: int) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    NULL and blank texts form one group. Rows that repeat an id and a text
    are all marked as kept; ``without_copies`` returns one of them. A NULL id
    is kept only in a group without any other id.
    """
    built = build_index(docs, id_col=id_col, text_col=text_col, **index)
    return built.entries.join(built.records.select("key", "digest", "keep_id", "group_size"), ["key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **index: int) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns unchanged."""
    records = build_index(docs, id_col=id_col, text_col=text_col, **index).records
    keys = ["_place", "_digest"]
    keepers = records.select(F.coalesce("keep_id", F.lit(_LAST_ID)).alias("_place"), F.col("digest").alias("_digest"))
    own = {"_place": F.coalesce(F.col(id_col), F.lit(_LAST_ID)).cast("long"), "_digest": F.unhex(F.sha2(normalised(F.col(text_col)), 256))}
    return docs.withColumns(own).join(keepers, keys, "left_semi").dropDuplicates(keys).drop(*keys)
