"""Summaries of the per-booking interest report.

All are aggregations over the report rows, so they run as map-side partial
aggregates followed by a shuffle of one row per key and partition; a hot
booking or plan costs nothing extra. Distinct counts inside a plan are
taken in two levels (first per stage, then per plan) to avoid expanding the
rows once per distinct aggregate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.interest import DEFAULT_GST, basis_points, days_late, interest_amounts
from arrears.operators.dedup import distinct_allocations
from arrears.operators.ledger import unapplied_advances
from arrears.plans.report import (
    INTEREST_REPORT_BY_BOOKING_SQL_BODY,
    as_of_column,
    balanced_ledger,
    interest_report_by_booking,
    interest_sql,
    ledger_sql,
)

# Candidate annual rates (percent) for the sensitivity table.
SENSITIVITY_RATES = [Decimal("10.25"), Decimal("12.00"), Decimal("18.00")]


def _money_sums() -> list[Column]:
    return [
        F.coalesce(F.sum("interest_percentage"), F.lit(0)).cast("long").alias("interest"),
        F.coalesce(F.sum("calculated_interest_18_percent"), F.lit(0)).cast("long").alias("gst"),
        F.coalesce(F.sum("calculated_interest_gst"), F.lit(0)).cast("long").alias("total"),
    ]


def _late() -> Column:
    return F.count(F.when(F.col("date_difference") > 0, F.lit(1))).cast("long").alias("late_payments")


def booking_interest_totals(report: DataFrame) -> DataFrame:
    """Per booking: payments, late payments, longest delay and interest owed."""
    return report.groupBy("booking_id").agg(
        F.count("allocation_id").cast("long").alias("payments"),
        _late(),
        F.max("date_difference").cast("long").alias("max_days_late"),
        *_money_sums(),
    )


def stage_interest_totals(report: DataFrame) -> DataFrame:
    """Per billed stage: payments, lateness, amount paid and interest earned."""
    # booking and name depend on the stage id, so grouping by them adds no groups
    # and keeps the aggregation hash-based.
    return report.groupBy("schedule_id", "booking_id", "stage_name").agg(
        F.count("allocation_id").cast("long").alias("payments"),
        _late(),
        F.coalesce(F.sum("received_amount"), F.lit(0)).cast("long").alias("paid_amount"),
        *_money_sums(),
    )


def monthly_interest_accrual(report: DataFrame) -> DataFrame:
    """Interest by calendar month of payment, over rows with a day count."""
    return (
        report.where(F.col("date_difference").isNotNull())
        .groupBy(F.trunc("received_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("payments"), _late(), *_money_sums())
    )


def project_interest_summary(report: DataFrame) -> DataFrame:
    """Per project payment plan: bookings, stages, late payments and interest.

    ``report`` carries ``payment_schedule_id``.
    """
    per_stage = report.groupBy("payment_schedule_id", "schedule_id").agg(
        F.first("booking_id", ignorenulls=True).alias("booking_id"),
        _late(),
        *_money_sums(),
    )
    return per_stage.groupBy("payment_schedule_id").agg(
        F.count_distinct("booking_id").cast("long").alias("bookings"),
        F.count("schedule_id").cast("long").alias("stages"),
        F.sum("late_payments").cast("long").alias("late_payments"),
        F.sum("interest").cast("long").alias("interest"),
        F.sum("gst").cast("long").alias("gst"),
        F.sum("total").cast("long").alias("total"),
    )


def top_interest_bookings(totals: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` bookings owing the most interest including tax, ranked."""
    order = [F.col("total").desc(), F.col("booking_id").asc()]
    best = totals.where(F.col("booking_id").isNotNull()).orderBy(*order).limit(top)
    # At most ``top`` rows remain; one ordered window over them is bounded work.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "booking_id", "total", "interest", "gst"
    )


def interest_by_receipt_type(report: DataFrame) -> DataFrame:
    """Interest split by receipt type exactly as stored (NULL is one group)."""
    return report.groupBy("customer_receipt_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        _late(),
        F.coalesce(F.sum("received_amount"), F.lit(0)).cast("long").alias("paid_amount"),
        *_money_sums(),
    )


def interest_rate_sensitivity(
    schedule: DataFrame,
    allocations: DataFrame,
    receipts: DataFrame,
    rates: list[Decimal] = SENSITIVITY_RATES,
    gst: Decimal = DEFAULT_GST,
) -> DataFrame:
    """Total interest over all bookings under each candidate rate, in one pass.

    Balances do not depend on the rate, so the ledger is built once and every
    rate's three rounded amounts are summed in the same aggregation.
    """
    for r in rates:
        basis_points(r, "rate")
    ledger = balanced_ledger(schedule, allocations, receipts, by_booking=True)
    days = days_late(F.col("due_date"), F.col("received_date"))
    paid = F.coalesce(F.col("amount"), F.lit(0)).cast("long")
    base = ledger.select(days.alias("d"), paid.alias("p"))
    aggs = []
    for i, r in enumerate(rates):
        interest, tax, total = interest_amounts(F.col("p"), F.col("d"), r, gst)
        aggs += [
            F.coalesce(F.sum(interest), F.lit(0)).cast("long").alias(f"i{i}"),
            F.coalesce(F.sum(tax), F.lit(0)).cast("long").alias(f"g{i}"),
            F.coalesce(F.sum(total), F.lit(0)).cast("long").alias(f"t{i}"),
        ]
    sums = base.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).cast("decimal(10,2)").alias("rate"),
                F.col(f"i{i}").alias("interest"),
                F.col(f"g{i}").alias("gst"),
                F.col(f"t{i}").alias("total"),
            )
            for i, r in enumerate(rates)
        ]
    )
    return sums.select(F.explode(rows).alias("r")).select("r.*")


def overdue_unpaid_stages(
    schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Stages past due with no allocation and no advance of their booking."""
    day = as_of_column(as_of)
    paid = distinct_allocations(allocations.where(F.col("object_id").isNotNull())).select(
        F.col("object_id").alias("id")
    ).distinct()
    adv_bookings = (
        unapplied_advances(allocations)
        .join(receipts.select(F.col("id").alias("receipt_id"), "booking_id"), "receipt_id")
        .where(F.col("booking_id").isNotNull())
        .select("booking_id")
        .distinct()
    )
    return (
        schedule.where(F.col("due_date").isNotNull() & (F.col("due_date") < day))
        .join(paid, "id", "left_anti")
        .join(adv_bookings, "booking_id", "left_anti")
        .select(
            F.col("id").alias("schedule_id"),
            "booking_id",
            "stage_name",
            "due_date",
            F.datediff(day, F.col("due_date")).cast("long").alias("days_overdue"),
        )
    )


def overpaid_stages(report: DataFrame) -> DataFrame:
    """(booking, stage name) balances that go negative."""
    return (
        report.groupBy("booking_id", "stage_name")
        .agg(
            F.min("initial_amount").cast("long").alias("min_initial_amount"),
            F.count(F.when(F.col("initial_amount") < 0, F.lit(1))).cast("long").alias("negative_rows"),
        )
        .where(F.col("min_initial_amount") < 0)
    )


def days_late_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days late per project plan.

    ``report`` carries ``payment_schedule_id``. The sketch's rank error is at
    most 1/``accuracy`` of the group size.
    """
    dated = report.where(F.col("allocation_id").isNotNull() & F.col("date_difference").isNotNull())
    return dated.groupBy("payment_schedule_id").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.percentile_approx("date_difference", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("date_difference", 0.9, accuracy).cast("long").alias("p90"),
    )


def approx_late_bookings_per_project(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bookings per plan with at least one late payment (HyperLogLog++)."""
    return (
        report.where(F.col("date_difference") > 0)
        .groupBy("payment_schedule_id")
        .agg(F.approx_count_distinct("booking_id", rsd).cast("long").alias("late_bookings"))
    )


def booking_report_with_plan(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, **kw) -> DataFrame:
    """Per-booking report rows, unordered, with each stage's payment plan."""
    return interest_report_by_booking(
        schedule, allocations, receipts, extra=["payment_schedule_id"], ordered=False, **kw
    )


def collections_vs_demand(schedule: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per calendar month: what fell due (stage totals by due date) against what came in
    (receipt amounts by received date). Both sides aggregate to one row per month
    before the outer join, so the join is tiny whatever the ledger size."""
    demand = (
        schedule.where(F.col("due_date").isNotNull())
        .groupBy(F.trunc("due_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("stages_due"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("demand"),
        )
    )
    collected = (
        receipts.where(F.col("received_date").isNotNull())
        .groupBy(F.trunc("received_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("receipts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("collected"),
        )
    )
    return demand.join(collected, "month", "full").select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["stages_due", "demand", "receipts", "collected"]],
    )


def receipt_status_exposure(report: DataFrame, receipts: DataFrame) -> DataFrame:
    """Interest carried by payments whose receipt is not cleared, per booking and status.

    ``report`` is the per-booking report with ``receipt_id``. Status is compared
    trimmed and in lower case; a missing receipt or a NULL status shows as
    ``unknown``. Rows without an allocation are left out.
    """
    status = receipts.select(F.col("id").alias("receipt_id"), F.lower(F.trim(F.col("status"))).alias("status"))
    paid = report.where(F.col("allocation_id").isNotNull()).join(status, "receipt_id", "left")
    label = F.coalesce(F.col("status"), F.lit("unknown"))
    return (
        paid.where(label != "cleared")
        .groupBy("booking_id", label.alias("status"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("payments"),
            F.coalesce(F.sum("received_amount"), F.lit(0)).cast("long").alias("paid_amount"),
            *_money_sums(),
        )
    )


# Reference SQL (DuckDB) over the raw source tables.
_REP = f"rep AS ({INTEREST_REPORT_BY_BOOKING_SQL_BODY})"
_SUMS = """CAST(coalesce(sum(interest_percentage), 0) AS BIGINT) AS interest,
  CAST(coalesce(sum(calculated_interest_18_percent), 0) AS BIGINT) AS gst,
  CAST(coalesce(sum(calculated_interest_gst), 0) AS BIGINT) AS total"""
_LATE = "CAST(count(*) FILTER (WHERE date_difference > 0) AS BIGINT) AS late_payments"

BOOKING_INTEREST_TOTALS_SQL = f"""WITH {_REP}
SELECT booking_id, CAST(count(allocation_id) AS BIGINT) AS payments, {_LATE},
  CAST(max(date_difference) AS BIGINT) AS max_days_late, {_SUMS}
FROM rep GROUP BY booking_id
"""

STAGE_INTEREST_TOTALS_SQL = f"""WITH {_REP}
SELECT schedule_id, any_value(booking_id) AS booking_id, any_value(stage_name) AS stage_name,
  CAST(count(allocation_id) AS BIGINT) AS payments, {_LATE},
  CAST(coalesce(sum(received_amount), 0) AS BIGINT) AS paid_amount, {_SUMS}
FROM rep GROUP BY schedule_id
"""

MONTHLY_INTEREST_ACCRUAL_SQL = f"""WITH {_REP}
SELECT CAST(date_trunc('month', received_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS payments,
  {_LATE}, {_SUMS}
FROM rep WHERE date_difference IS NOT NULL GROUP BY 1
"""

PROJECT_INTEREST_SUMMARY_SQL = f"""WITH {_REP}
SELECT payment_schedule_id, CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings,
  CAST(count(DISTINCT schedule_id) AS BIGINT) AS stages, {_LATE}, {_SUMS}
FROM rep GROUP BY payment_schedule_id
"""

TOP_INTEREST_BOOKINGS_SQL = f"""WITH t AS ({BOOKING_INTEREST_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, booking_id ASC) AS BIGINT) AS rank, booking_id, total,
  interest, gst
FROM t WHERE booking_id IS NOT NULL ORDER BY rank LIMIT 100
"""

INTEREST_BY_RECEIPT_TYPE_SQL = f"""WITH {_REP}
SELECT customer_receipt_type, CAST(count(*) AS BIGINT) AS payments, {_LATE},
  CAST(coalesce(sum(received_amount), 0) AS BIGINT) AS paid_amount, {_SUMS}
FROM rep GROUP BY customer_receipt_type
"""


def _sensitivity_sql() -> str:
    parts = []
    for r in SENSITIVITY_RATES:
        i, g, t = interest_sql("coalesce(amount, 0)", "days", basis_points(r), basis_points(DEFAULT_GST))
        parts.append(
            f"SELECT CAST({r} AS DECIMAL(10,2)) AS rate, CAST(coalesce(sum({i}), 0) AS BIGINT) AS interest, "
            f"CAST(coalesce(sum({g}), 0) AS BIGINT) AS gst, CAST(coalesce(sum({t}), 0) AS BIGINT) AS total FROM c"
        )
    return ledger_sql(True) + "\n" + "\nUNION ALL ".join(parts)


INTEREST_RATE_SENSITIVITY_SQL = _sensitivity_sql()

OVERDUE_UNPAID_STAGES_SQL = """
SELECT s.id AS schedule_id, s.booking_id, s.Stage_name AS stage_name, s.due_date,
       CAST(current_date - s.due_date AS BIGINT) AS days_overdue
FROM payment_schedule s
WHERE s.due_date IS NOT NULL AND s.due_date < current_date
  AND NOT EXISTS (SELECT 1 FROM receipt_allocations a WHERE a.object_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM receipt_allocations a JOIN customer_receipts r ON r.id = a.receipt_id
                  WHERE a.object_id IS NULL AND a.against = 'Advance' AND r.booking_id = s.booking_id)
"""

OVERPAID_STAGES_SQL = f"""WITH {_REP}
SELECT booking_id, stage_name, CAST(min(initial_amount) AS BIGINT) AS min_initial_amount,
  CAST(count(*) FILTER (WHERE initial_amount < 0) AS BIGINT) AS negative_rows
FROM rep GROUP BY booking_id, stage_name HAVING min(initial_amount) < 0
"""

COLLECTIONS_VS_DEMAND_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, count(*) AS stages_due,
                  coalesce(sum(total_amount), 0) AS demand
           FROM payment_schedule WHERE due_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', recieved_date) AS DATE) AS month, count(*) AS receipts,
             coalesce(sum(amount), 0) AS collected
      FROM customer_receipts WHERE recieved_date IS NOT NULL GROUP BY 1)
SELECT coalesce(d.month, c.month) AS month, CAST(coalesce(stages_due, 0) AS BIGINT) AS stages_due,
       CAST(coalesce(demand, 0) AS BIGINT) AS demand, CAST(coalesce(receipts, 0) AS BIGINT) AS receipts,
       CAST(coalesce(collected, 0) AS BIGINT) AS collected
FROM d FULL OUTER JOIN c ON d.month = c.month
"""

RECEIPT_STATUS_EXPOSURE_SQL = f"""WITH {_REP}
SELECT rep.booking_id, coalesce(lower(trim(r.status)), 'unknown') AS status, CAST(count(*) AS BIGINT) AS payments,
  CAST(coalesce(sum(received_amount), 0) AS BIGINT) AS paid_amount, {_SUMS}
FROM rep LEFT JOIN customer_receipts r ON r.id = rep.receipt_id
WHERE rep.allocation_id IS NOT NULL AND coalesce(lower(trim(r.status)), 'unknown') <> 'cleared'
GROUP BY 1, 2
"""
