"""Late-payment interest under other terms, forgiven, billed, or still growing.

These jobs need what each payment is charged, not the balance before it, so
they work on the paired ledger rows without running balances.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.interest import basis_points, days_late, default_received_amount, interest_amounts, interest_at_rates
from arrears.operators.ledger import ledger_rows
from arrears.operators.numbering import number_rows
from arrears.plans.accounts import open_amounts
from arrears.plans.report import INTEREST_REPORT_BY_BOOKING_SQL_BODY, interest_sql

# Annual rates in percent, each in force from its date on; the first holds from the beginning.
RATE_HISTORY = (
    (None, Decimal("10.25")),
    (dt.date(2020, 7, 1), Decimal("9.30")),
    (dt.date(2021, 10, 1), Decimal("8.75")),
    (dt.date(2023, 1, 1), Decimal("10.25")),
)
MOST_GRACE_DAYS = 30


def charged_rows(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """The per-booking report's rows with ``days``, ``interest``, ``gst`` and ``total``, without balances."""
    rows = ledger_rows(schedule, allocations, receipts, by_booking=True)
    days = days_late(F.col("due_date"), F.col("received_date"))
    interest, gst, total = interest_amounts(default_received_amount(F.col("amount")), days)
    return rows.select("*", days.alias("days"), interest.alias("interest"), gst.alias("gst"), total.alias("total"))


def _sums(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in names]


def rate_days(due: Column, received: Column, rates=RATE_HISTORY) -> Column:
    """Basis points in force on each day after ``due`` up to ``received``, added up."""
    total = F.lit(0).cast("long")
    for i, (start, rate) in enumerate(rates):
        before = due if start is None else F.greatest(due, F.lit(start - dt.timedelta(days=1)))
        last = F.least(received, F.lit(rates[i + 1][0] - dt.timedelta(days=1))) if i + 1 < len(rates) else received
        total += F.greatest(F.datediff(last, before), F.lit(0)) * F.lit(basis_points(rate))
    return F.when(due.isNotNull() & received.isNotNull(), total)


def interest_with_rate_history(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, rates=RATE_HISTORY) -> DataFrame:
    """Interest on each payment at the rates in force during its delay, beside the single-rate report.

    Every day after the due date, up to and including the day of payment, is
    charged at that day's rate. ``difference`` is the new total less the
    report's. Amounts are NULL where the days late are.
    """
    rows = charged_rows(schedule, allocations, receipts).where(F.col("allocation_id").isNotNull())
    interest, gst, total = interest_at_rates(
        default_received_amount(F.col("amount")), rate_days(F.col("due_date"), F.col("received_date"), rates)
    )
    return rows.select(
        "schedule_id", "allocation_id", "booking_id", "days", interest.alias("interest"), gst.alias("gst"), total.alias("total"), (total - F.col("total")).alias("difference")
    )


def late_fee_waivers(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, most_days: int = MOST_GRACE_DAYS) -> DataFrame:
    """Bookings that would owe no interest if payments up to ``grace_days`` late were forgiven.

    A reversal cancels the payment it reverses when both are equally late, so
    interest is netted per day count first. ``interest``, ``gst`` and
    ``total`` are what the waiver costs; bookings that owe nothing are left out.
    """
    rows = charged_rows(schedule, allocations, receipts).where(F.col("days").isNotNull())
    by_days = rows.groupBy("booking_id", "days").agg(F.count(F.lit(1)).alias("payments"), *_sums("interest", "gst", "total"))
    # One row per booking and day count: a busy booking has no more of them than there are day counts.
    longest = F.max(F.when(F.col("total") != 0, F.col("days"))).over(Window.partitionBy("booking_id"))
    forgiven = F.when(F.col("days").between(1, F.col("grace_days")), F.col("payments"))
    sums = by_days.withColumn("grace_days", longest).groupBy("booking_id", "grace_days").agg(
        F.coalesce(F.sum(forgiven), F.lit(0)).cast("long").alias("late_payments"), *_sums("interest", "gst", "total")
    )
    return sums.where((F.col("grace_days") <= most_days) & (F.col("total") > 0))


def interest_invoices(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """One invoice per booking and month of payment, numbered from 1 without gaps in each financial year.

    Financial years run from April to March and carry the year they begin in.
    Months whose interest and tax don't sum to more than 0 get no invoice.
    """
    rows = charged_rows(schedule, allocations, receipts).where(F.col("days").isNotNull() & F.col("booking_id").isNotNull())
    month = F.trunc("received_date", "month")
    billed = rows.groupBy(month.alias("month"), "booking_id").agg(*_sums("interest", "gst", "total")).where("total > 0")
    year = F.year(F.add_months("month", -3)).alias("financial_year")
    # Numbered over all years at once, on the whole cluster; each year then starts from its own first number.
    numbered = number_rows(billed.select(year, "*"), [F.col("month"), F.col("booking_id")], "place")
    first = numbered.groupBy("financial_year").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "financial_year").select(
        "financial_year", (F.col("place") - F.col("first") + 1).alias("invoice_no"), "month", "booking_id", "interest", "gst", "total"
    )


def interest_on_open_stages(schedule: DataFrame, allocations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Interest that has built up by ``as_of`` on overdue money nobody has paid.

    These are the amounts the report would charge if a stage's open amount
    were paid in one payment on that day.
    """
    day = F.lit(str(as_of)).cast("date")
    overdue = open_amounts(schedule, allocations).where(F.col("due_date") < day)
    days = F.datediff(day, "due_date").cast("long")
    interest, gst, total = interest_amounts(F.col("open"), days)
    return overdue.select(
        F.col("id").alias("schedule_id"), "booking_id", F.col("open").cast("long").alias("open_amount"), days.alias("days_overdue"),
        interest.alias("interest"), gst.alias("gst_amount"), total.alias("total"),
    )


# Reference SQL (DuckDB) over the raw source tables.
_RATE_DAYS = "greatest(least(t.received_date, h.last) - greatest(t.due_date, h.first - 1), 0) * h.bp"
_AT_RATES = interest_sql("received_amount", "rate_days", 1)
INTEREST_WITH_RATE_HISTORY_SQL = f"""
WITH h(first, last, bp) AS (VALUES
  (DATE '0001-01-02', DATE '2020-06-30', 1025), (DATE '2020-07-01', DATE '2021-09-30', 930),
  (DATE '2021-10-01', DATE '2022-12-31', 875), (DATE '2023-01-01', DATE '9999-12-31', 1025)),
t AS ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}),
d AS (SELECT t.*, (SELECT sum({_RATE_DAYS}) FROM h) AS known_days FROM t WHERE allocation_id IS NOT NULL),
r AS (SELECT *, CASE WHEN date_difference IS NOT NULL THEN known_days END AS rate_days FROM d)
SELECT schedule_id, allocation_id, booking_id, date_difference AS days, {_AT_RATES[0]} AS interest, {_AT_RATES[1]} AS gst,
  {_AT_RATES[2]} AS total, {_AT_RATES[2]} - calculated_interest_gst AS difference
FROM r
"""

LATE_FEE_WAIVERS_SQL = f"""
WITH t AS (SELECT * FROM ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}) WHERE date_difference IS NOT NULL),
d AS (SELECT booking_id, date_difference FROM t GROUP BY ALL HAVING sum(calculated_interest_gst) <> 0),
g AS (SELECT booking_id, max(date_difference) AS grace_days FROM d GROUP BY booking_id)
SELECT t.booking_id, grace_days, count(*) FILTER (date_difference BETWEEN 1 AND grace_days) AS late_payments,
  CAST(sum(interest_percentage) AS BIGINT) AS interest, CAST(sum(calculated_interest_18_percent) AS BIGINT) AS gst,
  CAST(sum(calculated_interest_gst) AS BIGINT) AS total
FROM t JOIN g ON t.booking_id IS NOT DISTINCT FROM g.booking_id
GROUP BY t.booking_id, grace_days HAVING grace_days <= {MOST_GRACE_DAYS} AND sum(calculated_interest_gst) > 0
"""

INTEREST_INVOICES_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', received_date) AS DATE) AS month, booking_id, CAST(sum(interest_percentage) AS BIGINT) AS interest,
    CAST(sum(calculated_interest_18_percent) AS BIGINT) AS gst, CAST(sum(calculated_interest_gst) AS BIGINT) AS total
  FROM ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}) WHERE date_difference IS NOT NULL AND booking_id IS NOT NULL
  GROUP BY ALL HAVING sum(calculated_interest_gst) > 0),
y AS (SELECT CAST(year(month) - CASE WHEN month(month) < 4 THEN 1 ELSE 0 END AS INTEGER) AS financial_year, * FROM m)
SELECT financial_year, row_number() OVER (PARTITION BY financial_year ORDER BY month, booking_id) AS invoice_no,
  month, booking_id, interest, gst, total FROM y
"""

_OPEN = interest_sql("open_amount", "days_overdue")
INTEREST_ON_OPEN_STAGES_SQL = f"""
WITH p AS (SELECT object_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM receipt_allocations) GROUP BY object_id),
o AS (SELECT id AS schedule_id, booking_id, CAST(total_amount - coalesce(paid, 0) AS BIGINT) AS open_amount,
        CAST(DATE '2024-12-31' - due_date AS BIGINT) AS days_overdue
      FROM payment_schedule LEFT JOIN p ON id = object_id)
SELECT *, {_OPEN[0]} AS interest, {_OPEN[1]} AS gst_amount, {_OPEN[2]} AS total FROM o WHERE open_amount > 0 AND days_overdue > 0
"""
