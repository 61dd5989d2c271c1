"""The late-payment interest report.

For each payment against each stage the report shows the balance before
the payment, the days late, simple interest on the amount paid, tax on the
interest and their total. Balances run per stage name (per booking and
stage name in the per-booking form) in the order due date, raw received
date, allocation id, stage id, NULLs first; a zero balance is shown as the
stage's paid-to-date amount. Unpaid stages show ``as_of`` and amount 0 but
NULL days and interest, because days are counted before the date is filled.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.interest import (
    DEFAULT_GST,
    DEFAULT_RATE,
    days_late,
    default_received_amount,
    default_received_date,
    due_amount_fallback,
    interest_amounts,
    rate_literal,
)
from arrears.operators.advances import fan_out_balances
from arrears.operators.dedup import distinct_allocations
from arrears.operators.ledger import attach_receipts, dated_advances, ledger_rows, stage_keys
from arrears.operators.numbering import number_rows
from arrears.operators.running import running_balance
from arrears.operators.runtime import BROADCAST_MAX_ROWS, bounded

# Ignores case and accents, as the source database's default collation does.
DEFAULT_COLLATION = "UNICODE_CI_AI"

LEDGER_ORDER = ["due_date", "received_date", "allocation_id", "schedule_id"]

# Ledger columns that a report shows but no balance depends on.
DETAILS = ["booking_id", "payment_schedule_id", "receipt_id", "customer_receipt_type"]

REPORT_COLUMNS = [
    "stage_name",
    "due_date",
    "initial_amount",
    "received_date",
    "received_amount",
    "customer_receipt_type",
    "date_difference",
    "interest_per",
    "interest_percentage",
    "calculated_interest_18_percent",
    "calculated_interest_gst",
]


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def name_key(collation: str | None) -> Column:
    return F.col("stage_name") if collation is None else F.collate(F.col("stage_name"), collation)


def numbered_names(stages: DataFrame, collation: str) -> DataFrame:
    """Add a ``name_number``, equal and in order where the stage names are so under ``collation``.

    Comparing texts under a collation is slow, so only the different spellings are compared.
    """
    key = name_key(collation)
    spellings = number_rows(stages.select("stage_name").distinct(), [key.asc_nulls_first()], "_number")
    numbers = spellings.select(
        F.col("stage_name").alias("_spelling"), F.min("_number").over(Window.partitionBy(key)).alias("name_number")
    )
    numbers, _ = bounded(numbers)
    return stages.join(numbers, F.col("stage_name").eqNullSafe(F.col("_spelling"))).drop("_spelling")


def _details_emptied(rows: DataFrame) -> DataFrame:
    """``rows`` with NULL details, so that these are neither read nor stored."""
    return rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in DETAILS if c in rows.columns})


def balanced_ledger(
    schedule: DataFrame,
    allocations: DataFrame,
    receipts: DataFrame,
    *,
    by_booking: bool = False,
    collation: str | None = None,
    missing_date: Column | None = None,
    details: bool = True,
) -> DataFrame:
    """Ledger rows with ``position``, ``previous_amount`` and the raw ``balance``.

    Given ``missing_date``, the date shown where a receipt is missing, a whole ledger
    with advances comes in the report's order, with a ``row_number``. Without
    ``details``, the columns ``DETAILS`` of a whole ledger are left NULL.
    """
    if not by_booking:
        advances, n = dated_advances(allocations, receipts, collation)
        if 0 < n <= BROADCAST_MAX_ROWS:
            dated = attach_receipts(distinct_allocations(allocations.where(F.col("object_id").isNotNull())), receipts)
            stages = stage_keys(schedule)
            if not details:
                stages, dated, advances = map(_details_emptied, (stages, dated, advances))
            if collation is None:
                return fan_out_balances(stages, dated, advances, receipts, "stage_name", missing_date)
            return fan_out_balances(numbered_names(stages, collation), dated, advances, receipts, "name_number", missing_date)
    rows = ledger_rows(schedule, allocations, receipts, by_booking=by_booking, collation=collation)
    if not (details or by_booking):
        rows = _details_emptied(rows)
    group = ([F.col("booking_id")] if by_booking else []) + [name_key(collation)]
    return running_balance(rows, group, LEDGER_ORDER, opening="total_paid_amount", amount="amount")


def report_from_ledger(
    ledger: DataFrame,
    *,
    as_of=None,
    rate: Decimal | str = DEFAULT_RATE,
    gst: Decimal | str = DEFAULT_GST,
    extra: list[str] = (),
) -> DataFrame:
    """Fill defaults and charge interest on balanced ledger rows; unordered."""
    days = days_late(F.col("due_date"), F.col("received_date"))
    paid = default_received_amount(F.col("amount"))
    interest, tax, total = interest_amounts(paid, days, rate, gst)
    return ledger.select(
        F.col("stage_name"),
        F.col("due_date"),
        due_amount_fallback(F.col("balance"), F.col("total_paid_amount")).cast("long").alias("initial_amount"),
        default_received_date(F.col("received_date"), as_of_column(as_of)).alias("received_date"),
        paid.alias("received_amount"),
        F.col("customer_receipt_type"),
        days.alias("date_difference"),
        rate_literal(rate).alias("interest_per"),
        interest.alias("interest_percentage"),
        tax.alias("calculated_interest_18_percent"),
        total.alias("calculated_interest_gst"),
        *[F.col(c) for c in extra],
    )


def report_order(by_booking: bool = False, collation: str | None = None) -> list[Column]:
    keys = ([F.col("booking_id")] if by_booking else []) + [
        name_key(collation),
        F.col("due_date"),
        F.col("received_date"),
        F.col("allocation_id"),
        F.col("schedule_id"),
    ]
    return [k.asc_nulls_first() for k in keys]


def interest_report(
    schedule: DataFrame,
    allocations: DataFrame,
    receipts: DataFrame,
    *,
    as_of=None,
    rate: Decimal | str = DEFAULT_RATE,
    gst: Decimal | str = DEFAULT_GST,
    collation: str | None = None,
    keep_receipt: bool = False,
    ordered: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Whole-ledger report, ordered unless told otherwise; every unapplied advance counts against every stage.

    ``collation`` (for example ``UNICODE_CI_AI``) makes stage names and the
    allocation kind compare under that collation; rows still show their own
    stage's name as stored. ``numbered`` adds each row's ``row_number`` in that order.
    """
    missing_date = as_of_column(as_of) if ordered else None
    ledger = balanced_ledger(schedule, allocations, receipts, collation=collation, missing_date=missing_date)
    in_order = "row_number" in ledger.columns
    extra = ["schedule_id", "allocation_id"] + (["receipt_id"] if keep_receipt else [])
    report = report_from_ledger(
        ledger, as_of=as_of, rate=rate, gst=gst, extra=extra + (["row_number"] if numbered and in_order else [])
    )
    if in_order or not ordered:
        return report
    order = report_order(collation=collation)
    return number_rows(report, order) if numbered else report.orderBy(*order)


def interest_report_by_booking(
    schedule: DataFrame,
    allocations: DataFrame,
    receipts: DataFrame,
    *,
    as_of=None,
    rate: Decimal | str = DEFAULT_RATE,
    gst: Decimal | str = DEFAULT_GST,
    extra: list[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """The report computed per booking: advances and stage names never cross bookings."""
    ledger = balanced_ledger(schedule, allocations, receipts, by_booking=True)
    cols = ["booking_id", "schedule_id", "allocation_id", *extra]
    report = report_from_ledger(ledger, as_of=as_of, rate=rate, gst=gst, extra=cols)
    return report.orderBy(*report_order(by_booking=True)) if ordered else report


# Reference SQL (DuckDB dialect) over the raw source tables, used to test the
# DataFrame plans. It keeps the pairing as one literal OR join, so it checks
# the union-based pairing above independently.
def ledger_sql(by_booking: bool) -> str:
    """WITH-clause whose last table ``c`` holds the balanced ledger rows."""
    adv_match = "AND ar.receipt_booking_id = s.booking_id" if by_booking else ""
    part = "s_booking_id, stage_name" if by_booking else "stage_name"
    return f"""
WITH a AS (SELECT DISTINCT id, against, amount, object_id, receipt_id FROM receipt_allocations),
r AS (SELECT id, recieved_date AS received_date, customer_receipt_tpye AS customer_receipt_type,
             booking_id FROM customer_receipts),
ar AS (SELECT a.*, r.received_date, r.customer_receipt_type, r.booking_id AS receipt_booking_id
       FROM a LEFT JOIN r ON r.id = a.receipt_id),
l AS (
  SELECT s.id AS schedule_id, s.Stage_name AS stage_name, s.due_date, s.total_paid_amount,
         s.booking_id AS s_booking_id, s.payment_schedule_id, ar.id AS allocation_id, ar.amount,
         ar.receipt_id, ar.received_date, ar.customer_receipt_type
  FROM payment_schedule s LEFT JOIN ar
    ON (s.id = ar.object_id OR (ar.object_id IS NULL AND ar.against = 'Advance' {adv_match}))
),
b AS (
  SELECT *,
    CAST(row_number() OVER w AS BIGINT) AS position,
    lag(amount) OVER w AS previous_amount,
    first_value(total_paid_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opening,
    coalesce(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spent,
    coalesce(count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - count(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nulls_before,
    CASE WHEN due_date > received_date THEN 0 ELSE received_date - due_date END AS days
  FROM l
  WINDOW w AS (PARTITION BY {part} ORDER BY due_date NULLS FIRST, received_date NULLS FIRST,
               allocation_id NULLS FIRST, schedule_id NULLS FIRST)
),
c AS (
  SELECT *, CAST(CASE WHEN opening IS NULL OR nulls_before > 0 THEN NULL ELSE opening - spent END AS BIGINT)
            AS balance
  FROM b
)"""


def interest_sql(amount: str, days: str, rate_bp: int = 1025, gst_bp: int = 1800) -> tuple[str, str, str]:
    """SQL for the three rounded amounts, halves away from zero, in exact integer arithmetic."""

    def rnd(n: str, d: int) -> str:
        return f"CAST(sign({n}) * ((2 * abs({n}) + {d}) // {2 * d}) AS BIGINT)"

    x = f"(CAST({amount} AS HUGEINT) * {days})"
    return (
        rnd(f"{x} * {rate_bp}", 3650000),
        rnd(f"{x} * {rate_bp * gst_bp}", 36500000000),
        rnd(f"{x} * {rate_bp * (10000 + gst_bp)}", 36500000000),
    )


def _report_sql(by_booking: bool, as_of: str = "current_date") -> str:
    booking_col = "s_booking_id AS booking_id, payment_schedule_id, " if by_booking else ""
    interest, tax, total = interest_sql("coalesce(amount, 0)", "days")
    return f"""{ledger_sql(by_booking)}
SELECT stage_name, due_date,
  CAST(CASE WHEN balance = 0 THEN total_paid_amount ELSE balance END AS BIGINT) AS initial_amount,
  coalesce(received_date, CAST({as_of} AS DATE)) AS received_date,
  CAST(coalesce(amount, 0) AS BIGINT) AS received_amount,
  customer_receipt_type,
  CAST(days AS BIGINT) AS date_difference,
  CAST(10.25 AS DECIMAL(10,2)) AS interest_per,
  {interest} AS interest_percentage,
  {tax} AS calculated_interest_18_percent,
  {total} AS calculated_interest_gst,
  {booking_col}schedule_id, allocation_id, receipt_id
FROM c
"""


# Report rows with schedule_id, allocation_id and receipt_id (and, per booking,
# booking_id and payment_schedule_id), for use as a derived table.
INTEREST_REPORT_SQL_BODY = _report_sql(by_booking=False)
INTEREST_REPORT_BY_BOOKING_SQL_BODY = _report_sql(by_booking=True)

INTEREST_REPORT_SQL = f"""
SELECT * EXCLUDE (receipt_id) FROM ({INTEREST_REPORT_SQL_BODY}) t
ORDER BY stage_name NULLS FIRST, due_date NULLS FIRST, received_date NULLS FIRST,
         allocation_id NULLS FIRST, schedule_id NULLS FIRST
"""

INTEREST_REPORT_BY_BOOKING_SQL = f"""
SELECT * EXCLUDE (receipt_id, payment_schedule_id) FROM ({INTEREST_REPORT_BY_BOOKING_SQL_BODY}) t
ORDER BY booking_id NULLS FIRST, stage_name NULLS FIRST, due_date NULLS FIRST,
         received_date NULLS FIRST, allocation_id NULLS FIRST, schedule_id NULLS FIRST
"""
