"""What each booking owes: ageing, statements of account and the growth of interest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations
from arrears.operators.running import running_balance
from arrears.plans.report import INTEREST_REPORT_BY_BOOKING_SQL_BODY

AGES = ["not_due", "days_1_30", "days_31_60", "days_61_90", "days_over_90", "undated"]
VOID = ["bounced", "cancelled"]


def _zero(money: Column) -> Column:
    return F.coalesce(money, F.lit(0)).cast("long")


def is_void(status: Column) -> Column:
    """True for receipts that brought no money: bounced or cancelled, however it is spelled."""
    return F.coalesce(F.lower(F.trim(status)).isin(VOID), F.lit(False))


def open_amounts(schedule: DataFrame, allocations: DataFrame) -> DataFrame:
    """Stages with ``open``, their total less all allocations applied to them, where it is above 0."""
    paid = (
        distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
        .groupBy(F.col("object_id").alias("id"))
        .agg(F.sum(_zero(F.col("amount"))).alias("paid"))
    )
    left = F.col("total_amount") - F.coalesce("paid", F.lit(0))
    return schedule.join(paid, "id", "left").withColumn("open", left).where(F.col("open") > 0).drop("paid")


def receivables_ageing(schedule: DataFrame, allocations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per booking, the open money of its stages by how long it has been due on ``as_of``."""
    days = F.datediff(F.lit(str(as_of)).cast("date"), F.col("due_date"))
    age = (
        F.when(days.isNull(), "undated")
        .when(days <= 0, "not_due")
        .when(days <= 30, "days_1_30")
        .when(days <= 60, "days_31_60")
        .when(days <= 90, "days_61_90")
        .otherwise("days_over_90")
    )
    held = open_amounts(schedule, allocations).select("booking_id", "open", age.alias("age"))
    sums = [_zero(F.sum(F.when(F.col("age") == a, F.col("open")))).alias(a) for a in AGES]
    return held.groupBy("booking_id").agg(*sums, F.sum("open").cast("long").alias("total_open"))


def booking_account_statement(schedule: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each booking's billed stages and receipts in date order with the balance owed after each."""
    zero = F.lit(0).cast("long")
    billed = schedule.select(
        "booking_id", F.col("due_date").alias("entry_date"), F.lit("stage").alias("entry"), F.lit(0).alias("_kind"),
        F.col("id").alias("entry_id"), _zero(F.col("total_amount")).alias("debit"), zero.alias("credit"),
    )
    paid = receipts.where(~is_void(F.col("status"))).select(
        "booking_id", F.col("received_date").alias("entry_date"), F.lit("receipt").alias("entry"), F.lit(1).alias("_kind"),
        F.col("id").alias("entry_id"), zero.alias("debit"), _zero(F.col("amount")).alias("credit"),
    )
    entries = billed.unionByName(paid).withColumns({"_paid": F.col("credit") - F.col("debit"), "_opening": zero})
    walked = running_balance(entries, [F.col("booking_id")], ["entry_date", "_kind", "entry_id"], opening="_opening", amount="_paid")
    return walked.select(
        "booking_id", "position", "entry_date", "entry", "entry_id", "debit", "credit", (F.col("balance") - F.col("_paid")).alias("balance")
    )


def report_as_of_history(report: DataFrame) -> DataFrame:
    """Per booking and month end, what the payments received up to then amount to.

    ``report`` is the per-booking interest report. Each booking has one row a
    month from its first payment to the last month of any payment.
    """
    dated = report.where(F.col("date_difference").isNotNull())
    monthly = dated.groupBy("booking_id", F.last_day("received_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("date_difference") > 0, 1)).alias("late_payments"),
        F.max("date_difference").alias("max_days_late"),
        F.sum("interest_percentage").alias("interest"),
        F.sum("calculated_interest_18_percent").alias("gst"),
        F.sum("calculated_interest_gst").alias("total"),
    )
    last = monthly.agg(F.trunc(F.max("month_end"), "month").alias("last"))  # one row
    spans = monthly.groupBy("booking_id").agg(F.trunc(F.min("month_end"), "month").alias("first")).join(F.broadcast(last), F.lit(True))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    calendar = spans.select(F.col("booking_id").alias("_booking"), months.alias("_month")).withColumn("_end", F.last_day("_month"))
    same = F.col("_booking").eqNullSafe(F.col("booking_id")) & (F.col("_end") == F.col("month_end"))
    upto = Window.partitionBy("_booking").orderBy("_end")  # one row a month
    summed = ["payments", "late_payments", "interest", "gst", "total"]
    totals = {c: F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long") for c in summed}
    totals["max_days_late"] = F.max("max_days_late").over(upto).cast("long")
    order = ["payments", "late_payments", "max_days_late", "interest", "gst", "total"]
    return calendar.join(monthly, same, "left").select(
        F.col("_end").alias("month_end"), F.col("_booking").alias("booking_id"), *[totals[c].alias(c) for c in order]
    )


def _spans(rows: DataFrame, name: str, money: str) -> DataFrame:
    """Where each row's money lies when a booking's rows are laid end to end by date and id."""
    laid = running_balance(
        rows.withColumn("_opening", F.lit(0).cast("long")), [F.col("booking_id")], ["day", "id"], opening="_opening", amount=money
    )
    start = -F.col("balance")
    return laid.select("booking_id", F.col("id").alias(name), start.alias("start"), (start + F.col(money)).alias("end"))


def allocate_unapplied_receipts(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments that would settle each booking's open stages, oldest first, from money not yet applied.

    Receipts and open stages of a booking are each laid end to end; a payment
    is where one of each overlap. To find overlaps without pairing all rows of
    a booking, its line is cut into about as many cells as it has open stages,
    and only rows in the same cell meet.
    """
    known = schedule.where(F.col("booking_id").isNotNull())
    applied = distinct_allocations(allocations).join(schedule.select(F.col("id").alias("object_id")), "object_id", "left_semi")
    used = applied.groupBy(F.col("receipt_id").alias("id")).agg(F.sum(_zero(F.col("amount"))).alias("used"))
    free = (
        receipts.where(F.col("booking_id").isNotNull() & ~is_void(F.col("status")))
        .join(used, "id", "left")
        .select("booking_id", "id", F.col("received_date").alias("day"), (F.col("amount") - F.coalesce("used", F.lit(0))).alias("free"))
        .where(F.col("free") > 0)
    )
    owed = open_amounts(known, allocations).select("booking_id", "id", F.col("due_date").alias("day"), "open")
    money, stages = _spans(free, "receipt_id", "free"), _spans(owed, "schedule_id", "open")

    width = F.greatest(F.ceil(F.max("end") / F.count(F.lit(1))), F.lit(1)).alias("width")
    lines = stages.groupBy("booking_id").agg(F.max("end").alias("owed"), width)

    def in_cells(spans: DataFrame) -> DataFrame:
        met = spans.join(lines, "booking_id").where(F.col("start") < F.col("owed")).withColumn("end", F.least("end", "owed"))
        cells = F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width")))
        return met.withColumn("cell", F.explode(cells)).drop("owed")

    left = in_cells(money)
    right = in_cells(stages).select("booking_id", "cell", "schedule_id", F.col("start").alias("from"), F.col("end").alias("to"))
    start, end = F.greatest("start", "from"), F.least("end", "to")
    paid = left.join(right, ["booking_id", "cell"]).where((end > start) & (F.floor(start / F.col("width")) == F.col("cell")))
    return paid.select("booking_id", "receipt_id", "schedule_id", (end - start).cast("long").alias("amount"))


# Reference SQL (DuckDB) over the raw source tables.
_ALLOCATIONS_SQL = "(SELECT DISTINCT id, object_id, receipt_id, coalesce(amount, 0) AS amount FROM receipt_allocations)"

_OPEN_SQL = f"""
SELECT s.*, s.total_amount - coalesce(p.paid, 0) AS open FROM payment_schedule s
LEFT JOIN (SELECT object_id, sum(amount) AS paid FROM {_ALLOCATIONS_SQL} GROUP BY object_id) p ON p.object_id = s.id
WHERE s.total_amount - coalesce(p.paid, 0) > 0
"""

RECEIVABLES_AGEING_SQL = f"""
WITH o AS (SELECT booking_id, open, DATE '2024-12-31' - due_date AS days FROM ({_OPEN_SQL}) t)
SELECT booking_id,
  CAST(coalesce(sum(open) FILTER (days <= 0), 0) AS BIGINT) AS not_due,
  CAST(coalesce(sum(open) FILTER (days BETWEEN 1 AND 30), 0) AS BIGINT) AS days_1_30,
  CAST(coalesce(sum(open) FILTER (days BETWEEN 31 AND 60), 0) AS BIGINT) AS days_31_60,
  CAST(coalesce(sum(open) FILTER (days BETWEEN 61 AND 90), 0) AS BIGINT) AS days_61_90,
  CAST(coalesce(sum(open) FILTER (days > 90), 0) AS BIGINT) AS days_over_90,
  CAST(coalesce(sum(open) FILTER (days IS NULL), 0) AS BIGINT) AS undated,
  CAST(sum(open) AS BIGINT) AS total_open
FROM o GROUP BY booking_id
"""

BOOKING_ACCOUNT_STATEMENT_SQL = """
WITH e AS (
  SELECT booking_id, due_date AS entry_date, 'stage' AS entry, 0 AS kind, id AS entry_id, coalesce(total_amount, 0) AS debit, 0 AS credit
  FROM payment_schedule
  UNION ALL
  SELECT booking_id, recieved_date, 'receipt', 1, id, 0, coalesce(amount, 0) FROM customer_receipts
  WHERE coalesce(lower(trim(status)), '') NOT IN ('bounced', 'cancelled'))
SELECT booking_id, CAST(row_number() OVER w AS BIGINT) AS position, entry_date, entry, entry_id, CAST(debit AS BIGINT) AS debit,
  CAST(credit AS BIGINT) AS credit, CAST(sum(debit - credit) OVER w AS BIGINT) AS balance
FROM e WINDOW w AS (PARTITION BY booking_id ORDER BY entry_date NULLS FIRST, kind, entry_id ROWS UNBOUNDED PRECEDING)
"""

REPORT_AS_OF_HISTORY_SQL = f"""
WITH r AS (SELECT *, last_day(received_date) AS m FROM ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}) t WHERE date_difference IS NOT NULL),
b AS (SELECT booking_id, min(m) AS first FROM r GROUP BY booking_id),
c AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS month_end
      FROM (SELECT unnest(generate_series(date_trunc('month', min(m)), max(m), INTERVAL 1 MONTH)) AS d FROM r) t)
SELECT c.month_end, b.booking_id, CAST(count(*) AS BIGINT) AS payments,
  CAST(count(*) FILTER (r.date_difference > 0) AS BIGINT) AS late_payments, CAST(max(r.date_difference) AS BIGINT) AS max_days_late,
  CAST(coalesce(sum(r.interest_percentage), 0) AS BIGINT) AS interest,
  CAST(coalesce(sum(r.calculated_interest_18_percent), 0) AS BIGINT) AS gst,
  CAST(coalesce(sum(r.calculated_interest_gst), 0) AS BIGINT) AS total
FROM b JOIN c ON c.month_end >= b.first
JOIN r ON r.booking_id IS NOT DISTINCT FROM b.booking_id AND r.m <= c.month_end
GROUP BY c.month_end, b.booking_id
"""

ALLOCATE_UNAPPLIED_RECEIPTS_SQL = f"""
WITH u AS (SELECT receipt_id, sum(amount) AS used FROM {_ALLOCATIONS_SQL} a
           WHERE object_id IN (SELECT id FROM payment_schedule) GROUP BY receipt_id),
f AS (SELECT c.booking_id, c.id, c.recieved_date AS day, c.amount - coalesce(u.used, 0) AS money
      FROM customer_receipts c LEFT JOIN u ON u.receipt_id = c.id
      WHERE c.booking_id IS NOT NULL AND coalesce(lower(trim(c.status)), '') NOT IN ('bounced', 'cancelled')
        AND c.amount - coalesce(u.used, 0) > 0),
fr AS (SELECT *, sum(money) OVER (PARTITION BY booking_id ORDER BY day NULLS FIRST, id) AS upto FROM f),
op AS (SELECT booking_id, id, open, sum(open) OVER (PARTITION BY booking_id ORDER BY due_date NULLS FIRST, id) AS upto
       FROM ({_OPEN_SQL}) t WHERE booking_id IS NOT NULL)
SELECT fr.booking_id, fr.id AS receipt_id, op.id AS schedule_id,
  CAST(least(fr.upto, op.upto) - greatest(fr.upto - fr.money, op.upto - op.open) AS BIGINT) AS amount
FROM fr JOIN op ON op.booking_id = fr.booking_id AND fr.upto - fr.money < op.upto AND op.upto - op.open < fr.upto
"""
