"""Contiguous shards of nearly equal bytes.

Each input partition's rows keep their order. Partition totals give every
partition its place in the global byte order, running sums inside a partition
give every row its own, and equal cuts of the whole yield the shards. Only
one narrow row per document is shuffled, never the text, and no partition
exceeds one input split, so no key can crowd a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

OVERHEAD = 16  # bytes a document takes beside its text


def balanced_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard (0 to ``shards`` - 1) and slot.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``; a NULL text has no
    bytes and the checksum of an empty one. A document belongs to the shard
    in which its middle byte falls, so shards differ by about one document.
    ``slot`` counts a shard's documents from 0 in order. Repeated rows and
    NULL ids are placed like any other; a shard may stay empty when there are
    fewer documents than shards or one document is larger than a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + OVERHEAD).cast("long")
    rows = docs.select(F.col(id_col), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    # Saved, so that totals and rows see the same partitions.
    rows = saved(rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "shard-rows")

    parts = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    everything = Window.partitionBy()
    starts = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy("at")
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    placed = rows.join(F.broadcast(starts), "part").select(
        id_col,
        "size",
        "text_crc32",
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within)).alias("place"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")
    )
