"""Running balances over ordered groups that may be arbitrarily large.

The report's balance is a recurrence along each group's rows: it starts at
the first row's opening amount and each later row is the previous balance
minus the previous amount, NULL for good once a NULL is met.

Most groups are small, and a window partitioned by the group walks them. The
rows are stored once, compressed, and counted by a hash of their group, which
shows where a group may be too large for one task (a shared stage name, a bulk
stage). Those rows are walked in blocks instead:

1. Range-partition the rows on (group, order) into contiguous blocks, so a
   large group spreads over many blocks and no block exceeds its share.
2. Within each (block, group) piece, compute local prefix values with
   windows; the pieces are bounded by the block size.
3. Each block boundary cuts at most one group, so the carries from earlier
   blocks form a table of at most one row per block. It is computed from
   the first and last row of every block and broadcast back, a size bound
   that holds whatever the data.

The blocks' local result is stored before it feeds both the carries and the
final rows, so both see the same block assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrears.operators.runtime import stored

# A window walks groups of up to this many rows, and a little more in a very large table.
GROUP_ROWS = 200_000
_COUNTERS = 4096


def running_balance(
    rows: DataFrame,
    group: list[Column],
    order: list[str],
    *,
    opening: str,
    amount: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``position``, ``previous_amount`` and ``balance`` to ``rows``.

    ``group`` are the grouping expressions (NULL forms its own group), ``order``
    the ascending, NULL-first ordering columns, which together with the group
    must identify a row. ``blocks`` walks every group in that many range blocks; by
    default only large groups are, and adaptive execution sizes the blocks.
    ``position`` numbers a row within its group from 1,
    ``previous_amount`` is ``amount`` of the row before, and ``balance`` is the
    first row's ``opening`` minus all earlier amounts, NULL once the opening
    or any earlier amount is NULL.
    """
    columns = {"opening": opening, "amount": amount}
    if blocks:
        return _walk_blocks(rows, group, order, blocks=blocks, **columns)
    rows = stored(rows)
    # Equal spellings of a collated text may differ in their hash, so such texts don't count.
    types = rows.select(*[g.alias(f"_g{i}") for i, g in enumerate(group)]).schema
    plain = [g for g, f in zip(group, types) if not isinstance(f.dataType, StringType) or f.dataType.isUTF8BinaryCollation()]
    counter = F.pmod(F.hash(*plain), F.lit(_COUNTERS)) if plain else F.lit(0)
    counts = {r[0]: r[1] for r in rows.groupBy(counter).count().collect()}
    most = GROUP_ROWS + 2 * sum(counts.values()) // _COUNTERS
    large = [c for c, n in counts.items() if n > most]
    if not large:
        return _walk_groups(rows, group, order, **columns)
    some = _walk_blocks(rows.where(counter.isin(large)), group, order, **columns)
    if len(large) == len(counts):
        return some
    return _walk_groups(rows.where(~counter.isin(large)), group, order, **columns).unionByName(some)


def _walk_groups(rows: DataFrame, group: list[Column], order: list[str], *, opening: str, amount: str) -> DataFrame:
    """The running values where each group fits one task."""
    walk = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    first = F.first(opening).over(walk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nulls = F.coalesce(F.sum(F.col(amount).isNull().cast("long")).over(before), F.lit(0))
    spent = F.coalesce(F.sum(amount).over(before), F.lit(0))
    return rows.select(
        "*",
        F.row_number().over(walk).cast("long").alias("position"),
        F.lag(amount).over(walk).alias("previous_amount"),
        F.when(first.isNotNull() & (nulls == 0), first - spent).cast("long").alias("balance"),
    )


def _walk_blocks(
    rows: DataFrame, group: list[Column], order: list[str], *, opening: str, amount: str, blocks: int | None = None
) -> DataFrame:
    """The running values of groups of any size, by contiguous range blocks."""
    gk = [f"_g{i}" for i in range(len(group))]
    df = rows.select("*", *[g.alias(k) for g, k in zip(group, gk)])

    key = [F.col(k).asc_nulls_first() for k in gk] + [F.col(c).asc_nulls_first() for c in order]
    # Without an explicit count the range shuffle is sized like any other
    # (adaptive execution's initial partition number and advisory size), so
    # blocks follow the data volume; coalesced ranges stay contiguous.
    ranged = (df.repartitionByRange(blocks, *key) if blocks else df.repartitionByRange(*key)).withColumn(
        "_blk", F.spark_partition_id()
    )

    piece = Window.partitionBy("_blk", *gk).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    before = piece.rowsBetween(Window.unboundedPreceding, -1)
    upto = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_blk", *gk)
    missing = F.col(amount).isNull().cast("long")
    local = ranged.select(
        "*",
        F.row_number().over(piece).alias("_lrn"),
        F.sum(amount).over(before).alias("_lsum"),
        F.sum(missing).over(before).alias("_lnul"),
        F.first(opening).over(upto).alias("_lfirst"),
        F.lag(amount).over(piece).alias("_llag"),
        F.count(F.lit(1)).over(whole).alias("_gcnt"),
        F.sum(amount).over(whole).alias("_gsum"),
        F.sum(missing).over(whole).alias("_gnul"),
    )
    local = stored(local)

    # First and last row of every block: at most two rows per block.
    sort_key = F.struct(*[F.col(k) for k in gk], *[F.col(c) for c in order])
    last_stats = F.struct(
        *[F.col(k) for k in gk],
        F.col("_gcnt").alias("cnt"),
        F.col("_gsum").alias("sum"),
        F.col("_gnul").alias("nul"),
        F.col("_lfirst").alias("first"),
        F.col(amount).alias("last"),
    )
    # Only the first and last row of each (block, group) piece can be a block's edge.
    boundary = local.where((F.col("_lrn") == 1) | (F.col("_lrn") == F.col("_gcnt")))
    edges = boundary.groupBy("_blk").agg(
        F.min_by(F.struct(*[F.col(k) for k in gk]), sort_key).alias("head"),
        F.max_by(last_stats, sort_key).alias("tail"),
    )
    tails = edges.select(
        "_blk",
        *[F.col(f"tail.{k}").alias(k) for k in gk],
        F.lit(1).alias("_kind"),
        F.col("tail.cnt").alias("cnt"),
        F.col("tail.sum").alias("sum"),
        F.col("tail.nul").alias("nul"),
        F.struct(F.col("tail.first").alias("v")).alias("first"),
        F.struct(F.col("tail.last").alias("v")).alias("last"),
    )
    heads = edges.select(
        "_blk",
        *[F.col(f"head.{k}").alias(k) for k in gk],
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("cnt"),
        F.lit(None).cast("long").alias("sum"),
        F.lit(None).cast("long").alias("nul"),
        F.lit(None).cast(tails.schema["first"].dataType).alias("first"),
        F.lit(None).cast(tails.schema["last"].dataType).alias("last"),
    )
    earlier = Window.partitionBy(*gk).orderBy("_blk", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        heads.unionByName(tails)
        .select(
            "_blk",
            *gk,
            "_kind",
            F.sum("cnt").over(earlier).alias("_ccnt"),
            F.sum("sum").over(earlier).alias("_csum"),
            F.sum("nul").over(earlier).alias("_cnul"),
            F.first("first", ignorenulls=True).over(earlier).alias("_cfirst"),
            F.last("last", ignorenulls=True).over(earlier).alias("_clast"),
        )
        .where((F.col("_kind") == 0) & (F.col("_ccnt") > 0))
        .drop("_kind")
    )
    carries = carries.select(*[F.col(c).alias(f"_c{c}") for c in carries.columns])
    cond = [local["_blk"] == carries["_c_blk"]] + [local[k].eqNullSafe(carries[f"_c{k}"]) for k in gk]
    joined = local.join(F.broadcast(carries), cond, "left")

    carried = F.col("_c_ccnt").isNotNull()
    first_open = F.when(carried, F.col("_c_cfirst.v")).otherwise(F.col("_lfirst"))
    spent = F.coalesce(F.col("_lsum"), F.lit(0)) + F.coalesce(F.col("_c_csum"), F.lit(0))
    nulls = F.coalesce(F.col("_lnul"), F.lit(0)) + F.coalesce(F.col("_c_cnul"), F.lit(0))
    result = joined.select(
        *[F.col(c) for c in rows.columns],
        (F.col("_lrn") + F.coalesce(F.col("_c_ccnt"), F.lit(0))).cast("long").alias("position"),
        F.when(F.col("_lrn") == 1, F.col("_c_clast.v")).otherwise(F.col("_llag")).alias("previous_amount"),
        F.when(first_open.isNull() | (nulls > 0), F.lit(None)).otherwise(first_open - spent).cast("long").alias("balance"),
    )
    return result
