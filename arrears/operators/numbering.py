"""Global row numbers without a single-partition window.

Rows are range-sorted across partitions; each partition's count gives the
offset of its first row (a table of one row per partition, broadcast), and a
row's number is its partition's offset plus its place in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.runtime import materialize


def number_rows(df: DataFrame, order: list[Column] | None = None, name: str = "row_number") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (or the current partition order)."""
    src = df.orderBy(*order) if order else df
    tagged = materialize(
        src.select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    )
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    # One row per partition: a bounded table, so a single ordered window over it is cheap.
    offsets = counts.select(
        "_p",
        "_m0",
        F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_p").select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.col("_m") - F.col("_m0") + 1).cast("long").alias(name),
    )
    return numbered.sortWithinPartitions(name)
