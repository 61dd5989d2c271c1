"""Entries to look at again: receipts entered twice, mistyped money, and changes between snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations
from arrears.operators.numbering import number_rows
from arrears.plans.charges import charged_rows

MOST_DAYS_APART = 7
FACTOR = 10
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ ", "abcdefghijklmnopqrstuvwxyz"  # the space has no counterpart and is removed
_PARTS = 3
# How far a part of the longer text can have moved in one that is 0, 1 or 2 digits shorter, within two edits.
_SHIFTS = {0: (-1, 0, 1), 1: (-1, 0), 2: (-2, -1, 0)}


def _parts(entries: DataFrame, moves: list[tuple[int, int]]) -> DataFrame:
    """Each entry with a ``key`` for every third of its digits, cut as in a text ``more`` digits longer and ``shift`` places on.

    Entries of one booking, amount and period have the same key where such parts are equal.
    """
    choices = [F.struct(F.lit(more).alias("more"), F.lit(shift).alias("shift"), F.lit(part).alias("part")) for more, shift in moves for part in range(_PARTS)]
    cut = entries.select("*", F.inline(F.array(*choices)))
    length = F.length("digits") + F.col("more")
    start, end = F.floor(length * F.col("part") / _PARTS), F.floor(length * (F.col("part") + 1) / _PARTS)
    piece = F.substring("digits", (start + F.col("shift") + 1).cast("int"), (end - start).cast("int"))
    inside = (start + F.col("shift") >= 0) & (end + F.col("shift") <= F.length("digits"))
    key = F.xxhash64("booking_id", "amount", "period", length, "part", piece)
    return cut.where(inside).select("id", "booking_id", "amount", "received_date", "text", key.alias("key"))


def receipt_duplicate_candidates(receipts: DataFrame, most_days: int = MOST_DAYS_APART) -> DataFrame:
    """Pairs of receipts of one booking and amount, a few days apart, whose payment texts are at most two edits apart.

    Spaces and the case of A-Z don't count as edits. NULL matches nothing.

    Two edits change at most two of three parts of a text's digits, so a pair
    always shares a part. Only receipts that share one, in the same or the
    next period of ``most_days``, are compared, however many a booking has.
    """
    text = F.translate("transaction_details", _CAPITALS, _SMALL)
    entries = receipts.select("id", "booking_id", "amount", "received_date", text.alias("text")).dropna()
    entries = entries.withColumn("digits", F.regexp_replace("text", "[^0-9]", ""))
    # Most receipts have no other of the same amount near them and go no further.
    near = Window.partitionBy("booking_id", "amount").orderBy("received_date", "id")
    before, after = (F.datediff("received_date", F.lag("received_date").over(near)), F.datediff(F.lead("received_date").over(near), "received_date"))
    entries = entries.withColumns({"before": before, "after": after}).where((F.col("before") <= most_days) | (F.col("after") <= most_days))
    period = F.floor(F.datediff("received_date", F.lit("1970-01-01").cast("date")) / (most_days + 1))
    entries = entries.select("id", "booking_id", "amount", "received_date", "text", "digits", period.alias("period"))

    longer = _parts(entries, [(0, 0)]).select("key", *[F.col(c).alias(f"_{c}") for c in ("id", "booking_id", "amount", "received_date", "text")])
    periods = F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1)).alias("period")
    around = entries.select(*[c for c in entries.columns if c != "period"], periods)
    shorter = _parts(around, [(more, shift) for more, shifts in _SHIFTS.items() for shift in shifts])
    same = (F.col("booking_id") == F.col("_booking_id")) & (F.col("amount") == F.col("_amount")) & (F.col("id") != F.col("_id"))
    met = shorter.join(longer, "key").where(same)
    apart = F.abs(F.datediff("received_date", "_received_date")).cast("long")
    edits = F.levenshtein("text", "_text", 2).cast("long")  # -1 beyond the limit
    pairs = met.where(apart <= most_days).select(
        F.least("id", "_id").alias("first_id"), F.greatest("id", "_id").alias("second_id"), "booking_id", "amount", apart.alias("days_apart"), edits.alias("edits")
    )
    return pairs.where("edits >= 0").distinct()


def mistyped_amounts(schedule: DataFrame, allocations: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Stage and allocation amounts over ``factor`` times what their plan and stage code normally bill.

    ``typical`` is the median of the positive stage totals of the plan and
    code. Small amounts are normal, since customers pay in instalments.
    """
    group = ["payment_schedule_id", "stage"]
    stages = schedule.select("id", *group, "total_amount")
    # All totals are numbered in one order, so a plan's middle one is found without gathering the plan in a task.
    ordered = number_rows(stages.where("total_amount > 0"), [F.col(c).asc_nulls_first() for c in (*group, "total_amount", "id")], "place")
    middle = ordered.groupBy(*group).agg((F.min("place") + F.floor((F.count(F.lit(1)) - 1) / 2)).alias("place"))
    typical = ordered.join(middle.select("place"), "place").select(*[F.col(c).alias(f"_{c}") for c in group], F.col("total_amount").alias("typical"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    judged = stages.join(F.broadcast(typical), same).select("id", "total_amount", "typical")  # one row per plan and stage code
    paid = distinct_allocations(allocations.where(F.col("object_id").isNotNull())).select(F.col("id").alias("allocation_id"), "object_id", "amount")
    far = F.abs("amount") > F.col("typical") * factor
    billed = judged.select(F.lit("stage").alias("kind"), "id", F.col("id").alias("schedule_id"), F.col("total_amount").alias("amount"), "typical")
    applied = paid.join(judged, F.col("object_id") == F.col("id")).select(
        F.lit("allocation").alias("kind"), F.col("allocation_id").alias("id"), F.col("object_id").alias("schedule_id"), "amount", "typical"
    )
    return billed.where(far).unionByName(applied.where(far))


Ledger = tuple[DataFrame, DataFrame, DataFrame]  # schedule, allocations, receipts


def ledger_snapshot_changes(before: Ledger, after: Ledger) -> DataFrame:
    """Allocations that differ between two snapshots of the ledger, with the interest they carry in each.

    ``change`` is ``added`` or ``removed`` if only one snapshot has the
    allocation, ``changed`` if its own columns differ and ``recharged`` if
    only its interest does, for example because a receipt's date was corrected.
    """

    def snapshot(ledger: Ledger, suffix: str) -> DataFrame:
        allocations = distinct_allocations(ledger[1])
        totals = charged_rows(*ledger).groupBy(F.col("allocation_id").alias("id")).agg(F.sum("total").alias("total"))
        columns = F.struct(*[c for c in allocations.columns if c != "id"])
        held = allocations.select("id", "amount", columns.alias("columns")).join(totals, "id", "left")
        return held.select(F.col("id").alias("allocation_id"), *[F.col(c).alias(f"{c}_{suffix}") for c in ("amount", "columns", "total")])

    both = snapshot(before, "before").join(snapshot(after, "after"), "allocation_id", "full")
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_before", "total_after")]
    change = (
        F.when(F.col("columns_before").isNull(), "added")
        .when(F.col("columns_after").isNull(), "removed")
        .when(F.col("columns_before") != F.col("columns_after"), "changed")
        .when(totals[0] != totals[1], "recharged")
    )
    return both.select("allocation_id", change.alias("change"), "amount_before", "amount_after", *totals).where(F.col("change").isNotNull())


# Reference SQL (DuckDB) over the raw source tables.
MISTYPED_AMOUNTS_SQL = f"""
WITH m AS (SELECT payment_schedule_id AS plan, Stage AS code, quantile_disc(total_amount, 0.5) AS typical FROM payment_schedule WHERE total_amount > 0 GROUP BY ALL),
s AS (SELECT id, total_amount, typical FROM payment_schedule JOIN m ON plan IS NOT DISTINCT FROM payment_schedule_id AND code IS NOT DISTINCT FROM Stage)
SELECT 'stage' AS kind, id, id AS schedule_id, total_amount AS amount, typical FROM s WHERE abs(total_amount) > {FACTOR} * typical
UNION ALL SELECT 'allocation', a.id, s.id, a.amount, typical FROM (SELECT DISTINCT * FROM receipt_allocations) a JOIN s ON a.object_id = s.id
WHERE abs(a.amount) > {FACTOR} * typical
"""
