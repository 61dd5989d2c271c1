"""Forecast of customer payments from billed stages and past paying habits.

Customers pay a stage over the months around its due date. The habit of the
last ``HISTORY`` months, as the share of billed money paid so many months after
it falls due, is laid over the stages' due dates to give the months to come. A
level factor then covers money that no stage explains, such as advances.

The ledger is read once for each sum; everything after that is a table of
months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations

HISTORY = 36  # months of payments that habits are learned from
LEVEL = 12  # months of receipts that set the level


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _paid_between(billed: DataFrame, first: int, last: int) -> DataFrame:
    """``billed`` for each month of payment from ``first`` to ``last``, with the months since it fell due."""
    spread = billed.select("due", "billed", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("paid"))
    return spread.withColumn("lag", F.col("paid") - F.col("due"))


def collections_forecast(
    schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, *, cut_off: dt.date, months: int = 12
) -> DataFrame:
    """(month, forecast, actual) for each of the ``months`` calendar months after ``cut_off``, a month's end.

    The forecast knows the stages' planned values and only receipts received
    by ``cut_off``. An allocation counts for at most its stage's total, so that
    mistyped amounts don't pass for a habit. ``actual`` is what was received.
    Without earlier payments the forecast is 0.
    """
    last = cut_off.year * 12 + cut_off.month - 1
    received = receipts.where(F.col("received_date").isNotNull())
    known = received.where(F.col("received_date") <= F.lit(cut_off))
    paid_in = month_number(F.col("received_date"))

    stages = schedule.where(F.col("due_date").isNotNull() & (F.col("total_amount") > 0))
    stages = stages.select(F.col("id").alias("object_id"), month_number(F.col("due_date")).alias("due"), "total_amount")
    billed = stages.groupBy("due").agg(F.sum("total_amount").alias("billed"))

    recent = known.where(paid_in > last - HISTORY).select(F.col("id").alias("receipt_id"), paid_in.alias("paid"))
    limit = F.col("total_amount")
    habits = (
        distinct_allocations(allocations)
        .join(recent, "receipt_id")
        .join(stages, "object_id")
        .groupBy((F.col("paid") - F.col("due")).alias("lag"))
        .agg(F.sum(F.greatest(-limit, F.least(limit, F.col("amount")))).alias("paid_amount"))
    )
    open_to_pay = _paid_between(billed, last - HISTORY + 1, last).groupBy("lag").agg(F.sum("billed").alias("billed_amount"))
    shares = habits.join(open_to_pay, "lag").select("lag", (F.col("paid_amount") / F.col("billed_amount")).alias("share"))

    expected = _paid_between(billed, last - LEVEL + 1, last + months).join(shares, "lag")
    expected = expected.groupBy("paid").agg(F.sum(F.col("billed") * F.col("share")).alias("expected"))
    actual = received.groupBy(paid_in.alias("paid")).agg(F.sum("amount").alias("actual"))

    span = schedule.sparkSession.range(last - LEVEL + 1, last + months + 1).select(F.col("id").cast("int").alias("paid"))
    laid = span.join(expected, "paid", "left").join(actual, "paid", "left")
    past = F.col("paid") <= last
    everything = Window.partitionBy()  # LEVEL + months rows
    level = F.try_divide(
        F.sum(F.when(past, F.coalesce("actual", F.lit(0)))).over(everything), F.sum(F.when(past, F.col("expected"))).over(everything)
    )
    forecast = F.greatest(F.round(F.col("expected") * level), F.lit(0.0))
    return (
        laid.select("paid", forecast.alias("forecast"), "actual")
        .where(~past)
        .select(
            F.make_date(F.floor(F.col("paid") / 12).cast("int"), F.col("paid") % 12 + 1, F.lit(1)).alias("month"),
            F.coalesce("forecast", F.lit(0)).cast("long").alias("forecast"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        )
    )
