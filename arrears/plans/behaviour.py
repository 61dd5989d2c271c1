"""How customers pay: how long stages stay unpaid, spells of regular payment, and groups of like bookings."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations
from arrears.plans.accounts import is_void
from arrears.plans.charges import charged_rows

LONGEST_PAUSE = 90
SEGMENTS = 4
GRID = 200  # cells per feature in which bookings are summed up before clustering


def _day(date: dt.date | str) -> Column:
    return F.lit(str(date)).cast("date")


def time_to_payment_curves(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per payment plan, the share of billed stages still unpaid so many days after they fell due.

    A Kaplan-Meier estimate: stages still open on ``as_of`` count among
    ``open_stages`` up to the day they have been followed, and no longer. A
    stage is paid on the first day by whose end its payments reach its total.
    """
    stages = schedule.where((F.col("total_amount") > 0) & (F.col("due_date") <= _day(as_of))).select("id", "payment_schedule_id", "due_date", "total_amount")
    dates = receipts.where(F.col("received_date") <= _day(as_of)).select(F.col("id").alias("receipt_id"), "received_date")
    # Summed per day first, so that even the busiest stage has no more rows than there are days.
    daily = (
        distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
        .join(dates, "receipt_id")
        .groupBy(F.col("object_id").alias("id"), "received_date")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid"))
    )
    so_far = F.sum("paid").over(Window.partitionBy("id").orderBy("received_date"))
    reached = daily.withColumn("so_far", so_far).join(stages.select("id", "total_amount"), "id").where(F.col("so_far") >= F.col("total_amount"))
    settled = reached.groupBy("id").agg(F.min("received_date").alias("settled"))
    days = F.greatest(F.datediff(F.coalesce("settled", _day(as_of)), "due_date"), F.lit(0)).cast("long")
    followed = stages.join(settled, "id", "left").groupBy("payment_schedule_id", days.alias("day"))
    counts = followed.agg(F.count(F.lit(1)).alias("ended"), F.count("settled").alias("paid_stages"))
    plan = Window.partitionBy("payment_schedule_id")  # a row per day, however many stages
    at_risk = counts.withColumn("open_stages", F.sum("ended").over(plan.orderBy(F.desc("day"))))
    share = F.product(1 - F.col("paid_stages") / F.col("open_stages")).over(plan.orderBy("day"))
    curve = at_risk.where("paid_stages > 0").withColumn("unpaid_share", share)
    return curve.select("payment_schedule_id", "day", "open_stages", "paid_stages", "unpaid_share")


def payment_spells(receipts: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """Per booking, periods in which no two payments were more than ``longest_pause`` days apart.

    Bounced, cancelled and undated receipts don't count. ``gap_days`` is the
    pause before a period, NULL before the first.
    """
    counted = receipts.where(F.col("received_date").isNotNull() & ~is_void(F.col("status")))
    # Summed per day first, so that even the busiest booking has no more rows than there are days.
    daily = counted.groupBy("booking_id", "received_date").agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("amount"))
    in_order = Window.partitionBy("booking_id").orderBy("received_date")
    pause = F.datediff("received_date", F.lag("received_date").over(in_order)).cast("long")
    starts = daily.withColumn("pause", pause).withColumn("starts", F.coalesce(F.col("pause") > longest_pause, F.lit(True)))
    numbered = starts.withColumn("period", F.sum(F.col("starts").cast("long")).over(in_order))
    return numbered.groupBy("booking_id", "period").agg(
        F.min("received_date").alias("first_date"),
        F.max("received_date").alias("last_date"),
        F.sum("receipts").cast("long").alias("receipts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        F.max(F.when(F.col("starts"), F.col("pause"))).alias("gap_days"),
    )


def payment_features(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(booking_id, days_late, paid_share) of every booking that was billed money up to ``as_of``.

    ``days_late`` averages over the booking's payments and ``paid_share`` is
    the part of the billed money that has been paid, between 0 and 1.
    """
    due = schedule.where(F.col("booking_id").isNotNull() & (F.col("due_date") <= _day(as_of)))
    applied = distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
    paid = applied.groupBy(F.col("object_id").alias("id")).agg(F.sum("amount").alias("paid"))
    bookings = due.join(paid, "id", "left").groupBy("booking_id").agg(F.sum("total_amount").alias("billed"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    late = charged_rows(schedule, allocations, receipts).groupBy("booking_id").agg(F.avg("days").alias("days_late"))
    share = F.least(F.greatest(F.col("paid") / F.col("billed"), F.lit(0.0)), F.lit(1.0))
    return bookings.where("billed > 0").join(late, "booking_id", "left").select(
        "booking_id", F.coalesce("days_late", F.lit(0.0)).alias("days_late"), share.alias("paid_share")
    )


def weighted_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = 30) -> np.ndarray:
    """Centres of the ``k`` groups with the least squared distances, the best of several seeded starts."""
    best, least = points[:k], np.inf
    for seed in range(starts):
        chance = np.random.default_rng(seed)
        centres = points[chance.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < min(k, len(points)):  # next centres far from those there are
            far = ((points[:, None] - centres) ** 2).sum(-1).min(1) * weights
            if not far.sum():
                break
            centres = np.vstack([centres, points[chance.choice(len(points), p=far / far.sum())]])
        for _ in range(200):
            nearest = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
            sums = np.column_stack([np.bincount(nearest, weights * x, len(centres)) for x in points.T])
            size = np.bincount(nearest, weights, len(centres))[:, None]
            moved = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        error = (((points[:, None] - centres) ** 2).sum(-1).min(1) * weights).sum()
        if error < least * (1 - 1e-9):
            best, least = centres, error
    return best


def payment_behaviour_segments(features: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Group bookings by how late and how much of their bills they pay; 1 pays soonest.

    Bookings are first summed up in a grid over both features, whose size
    doesn't depend on their number. Clustering the grid instead of the rows
    allows many starts, so the groups hardly depend on chance or row order.
    """
    logged = F.log1p("days_late")
    scale = features.agg(F.stddev_pop(logged), F.stddev_pop("paid_share"), F.max(logged)).first()
    if scale[2] is None:
        return features.withColumn("segment", F.lit(1))
    x, y = logged / (scale[0] or 1.0), F.col("paid_share") / (scale[1] or 1.0)
    cell = [F.floor(logged / ((scale[2] or 1.0) / GRID)).alias("i"), F.floor(F.col("paid_share") * GRID).alias("j")]
    grid = features.groupBy(*cell).agg(F.avg(x), F.avg(y), F.count(F.lit(1))).orderBy("i", "j").toPandas().to_numpy(float)
    centres = weighted_centres(grid[:, 2:4], grid[:, 4], segments)
    distance = [F.struct(((x - float(a)) ** 2 + (y - float(b)) ** 2).alias("d"), F.lit(i).alias("group")) for i, (a, b) in enumerate(centres)]
    grouped = features.withColumn("group", (F.least(*distance) if len(distance) > 1 else distance[0])["group"])
    order = Window.orderBy("mean", "group")  # one row per group
    ranks = grouped.groupBy("group").agg(F.avg("days_late").alias("mean")).select("group", F.row_number().over(order).alias("segment"))
    return grouped.join(F.broadcast(ranks), "group").select("booking_id", "days_late", "paid_share", "segment")


# Reference SQL (DuckDB) over the raw source tables.
TIME_TO_PAYMENT_CURVES_SQL = """
WITH a AS (SELECT DISTINCT id, amount, object_id, receipt_id FROM receipt_allocations),
s AS (SELECT * FROM payment_schedule WHERE total_amount > 0 AND due_date <= DATE '2024-12-31'),
p AS (SELECT s.id, recieved_date, sum(coalesce(a.amount, 0)) OVER (PARTITION BY s.id ORDER BY recieved_date) AS so_far, total_amount
      FROM s JOIN a ON a.object_id = s.id JOIN customer_receipts r ON r.id = a.receipt_id WHERE recieved_date <= DATE '2024-12-31'),
f AS (SELECT id, min(recieved_date) AS settled FROM p WHERE so_far >= total_amount GROUP BY id),
d AS (SELECT payment_schedule_id, settled, greatest(coalesce(settled, DATE '2024-12-31') - due_date, 0) AS day FROM s LEFT JOIN f USING (id)),
e AS (SELECT payment_schedule_id, day, count(settled) AS paid_stages, count(*) AS ended FROM d GROUP BY payment_schedule_id, day),
c AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY payment_schedule_id ORDER BY day DESC) AS BIGINT) AS open_stages FROM e)
SELECT payment_schedule_id, CAST(day AS BIGINT) AS day, open_stages, paid_stages,
  product(1 - paid_stages / open_stages) OVER (PARTITION BY payment_schedule_id ORDER BY day) AS unpaid_share
FROM c WHERE paid_stages > 0
"""

PAYMENT_SPELLS_SQL = """
WITH r AS (SELECT *, recieved_date - lag(recieved_date) OVER w AS pause FROM customer_receipts
  WHERE recieved_date IS NOT NULL AND coalesce(lower(trim(status)), '') NOT IN ('bounced', 'cancelled')
  WINDOW w AS (PARTITION BY booking_id ORDER BY recieved_date, id)),
p AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 90) OVER (PARTITION BY booking_id ORDER BY recieved_date, id) AS period FROM r)
SELECT booking_id, period, min(recieved_date) AS first_date, max(recieved_date) AS last_date, count(*) AS receipts,
  CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount, CAST(max(pause) FILTER (pause > 90) AS BIGINT) AS gap_days
FROM p GROUP BY booking_id, period
"""
