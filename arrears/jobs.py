"""Runnable jobs: each takes a SparkSession and a folder holding the three
ledger tables as Parquet (payment_schedule, receipt_allocations,
customer_receipts) and returns its result as a DataFrame.

Report jobs use the report date in the session setting ``arrears.as_of``
(yyyy-mm-dd), or today. Jobs that write tables keep them in
``arrears.operators.runtime.job_folder(spark, <job name>, folder)``, the same
folder on every run, so a rerun replaces them. A stream continues where it
stopped, or starts anew when files it has already used have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arrears.operators.dedup import distinct_allocations
from arrears.operators.runtime import job_folder, materialize
from arrears.plans import accounts, bank, behaviour, charges, checks, forecast, ledger_views, links, models, review, statements, summaries
from arrears.plans import report as reports
from arrears.sinks import ledger_tables, report_files
from arrears.sinks.versioned import publish, read_current
from arrears.sources import (
    load_bank_statement,
    load_customer_receipts as _load_receipts,
    load_payment_schedule as _load_schedule,
    load_receipt_allocations as _load_allocations,
    read_ledger,
)
from arrears.schemas import ALLOCATIONS_TABLE, RECEIPTS_TABLE, SCHEDULE_TABLE
from arrears.streaming import feeds
from arrears.streaming.progress import run_folder


DEFAULT_AGEING_DATE = "2024-12-31"
FORECAST_CUT_OFF = dt.date(2023, 12, 31)


def _as_of(spark: SparkSession):
    return spark.conf.get("arrears.as_of", None)


# Loading and publishing


def load_payment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Payment stages in their declared schema with lower-case names; stage names stay text."""
    return _load_schedule(spark, folder)


def load_receipt_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation rows in their declared schema, repeated deliveries kept as they are."""
    return _load_allocations(spark, folder)


def load_customer_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer receipts in their declared schema, misspelled date and type columns renamed."""
    return _load_receipts(spark, folder)


def publish_ledger_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the three ledgers into clean, atomically replaced tables; returns their row counts."""
    return ledger_tables.publish_ledger(*read_ledger(spark, folder), job_folder(spark, "publish_ledger_tables", folder))


def deduplicate_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per allocation id, dropping repeated deliveries."""
    return distinct_allocations(_load_allocations(spark, folder))


# Ledger checks


def quarantine_orphan_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocations the report drops or cannot date, with the reason, written to their own table."""
    out = job_folder(spark, "quarantine_orphan_allocations", folder)
    publish(checks.orphan_allocations(*read_ledger(spark, folder)), out)
    return read_current(spark, out)


def ledger_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts; with ``arrears.integrity.max.<check>`` settings, fails (or warns when
    ``arrears.integrity.mode`` is ``warn``) if a count exceeds its limit."""
    counts = checks.integrity_counts(*read_ledger(spark, folder))
    limits = {
        c: int(v) for c in checks.CHECKS if (v := spark.conf.get(f"arrears.integrity.max.{c}", None)) is not None
    }
    if limits:
        checks.enforce_thresholds(counts, limits, spark.conf.get("arrears.integrity.mode", "fail"))
    return counts


def receipt_allocation_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose amount differs from the sum of the allocations made from them."""
    return checks.receipt_allocation_mismatch(_load_allocations(spark, folder), _load_receipts(spark, folder))


def stage_paid_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Stages whose recorded paid-to-date amount disagrees with their allocations."""
    return checks.stage_paid_mismatch(_load_schedule(spark, folder), _load_allocations(spark, folder))


def cross_booking_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocations applying one booking's receipt to another booking's stage."""
    return checks.cross_booking_allocations(*read_ledger(spark, folder))


def bounced_receipt_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocations counted as payments although their receipt bounced or was cancelled."""
    return checks.bounced_receipt_allocations(*read_ledger(spark, folder))


def receipts_without_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts that no allocation refers to: money received but applied to nothing."""
    return checks.receipts_without_allocations(_load_allocations(spark, folder), _load_receipts(spark, folder))


def late_entered_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts entered into the books more than 30 days after they were received."""
    return checks.late_entered_receipts(_load_receipts(spark, folder))


def stale_stage_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stages whose stored balance is not total amount minus amount paid."""
    return checks.stale_stage_balances(_load_schedule(spark, folder))


def allocation_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Each negative allocation with how many earlier allocations it may cancel, and the first."""
    return checks.allocation_reversals(_load_allocations(spark, folder))


def unallocated_advances(spark: SparkSession, folder: str) -> DataFrame:
    """Advances held unapplied, which the whole-ledger report charges against every stage."""
    return checks.advances_with_receipts(_load_allocations(spark, folder), _load_receipts(spark, folder))


def payment_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings tied together through receipts applied across bookings, as connected groups."""
    return links.payment_link_components(*read_ledger(spark, folder))


# The ledger behind the report


def ledger_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row's position within its stage name, in running-balance order."""
    return ledger_views.ledger_order(*read_ledger(spark, folder))


def previous_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The raw amount of the ledger row before each row under the same stage name."""
    return ledger_views.previous_payment(*read_ledger(spark, folder))


def stage_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The raw balance before each payment under a stage name, before the zero fallback."""
    return ledger_views.stage_running_balance(*read_ledger(spark, folder))


def advance_fan_out_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and interest each unapplied advance adds to the whole-ledger report."""
    return ledger_views.advance_fan_out(*read_ledger(spark, folder))


def shared_stage_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stage names that share one running balance, with their stages and bookings."""
    return ledger_views.shared_stage_name_groups(_load_schedule(spark, folder))


def busiest_stage_names(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stage names with the most report rows: the largest balance groups."""
    return ledger_views.busiest_stage_names(*read_ledger(spark, folder))


def interest_on_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Interest, GST and total for every allocation amount at fixed day counts, to check rounding."""
    return ledger_views.interest_on_amounts(_load_allocations(spark, folder))


# Reports


def interest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole-ledger late-payment interest report, ordered."""
    return reports.interest_report(*read_ledger(spark, folder), as_of=_as_of(spark))


def interest_report_by_booking(spark: SparkSession, folder: str) -> DataFrame:
    """The interest report computed separately for each booking, ordered."""
    return reports.interest_report_by_booking(*read_ledger(spark, folder), as_of=_as_of(spark))


def interest_report_collated(spark: SparkSession, folder: str) -> DataFrame:
    """The whole-ledger report with stage names and kinds compared ignoring case and accents."""
    return reports.interest_report(
        *read_ledger(spark, folder), as_of=_as_of(spark), collation=reports.DEFAULT_COLLATION
    )


def _numbered_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.interest_report(*read_ledger(spark, folder), as_of=_as_of(spark), numbered=True)


def _booking_report(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.booking_report_with_plan(*read_ledger(spark, folder), as_of=_as_of(spark))


# Printed forms and exports


def interest_report_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with its page, line and printed values, as the PDF lays it out.

    The job's folder holds them as ``rows``, and as ``headers`` the label row of every page.
    """
    out = job_folder(spark, "interest_report_pdf", folder)
    publish(statements.pdf_rows(_numbered_report(spark, folder)), f"{out}/rows")
    rows = read_current(spark, f"{out}/rows")
    publish(statements.pdf_page_headers(rows), f"{out}/headers")
    return rows


def interest_report_html(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row as one escaped HTML table row, numbered in report order.

    The job's folder holds the whole titled page: these rows between its heading and its end.
    """
    out = job_folder(spark, "interest_report_html", folder)
    publish(statements.html_page(statements.html_rows(_numbered_report(spark, folder))), out)
    return statements.data_rows(read_current(spark, out))


def booking_statements_html(spark: SparkSession, folder: str) -> DataFrame:
    """One titled HTML statement per booking holding its report rows in order."""
    return statements.booking_statements_html(_booking_report(spark, folder))


def booking_statement_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking's HTML statement in printed pages, so that no value grows with the booking."""
    return statements.booking_statement_html_pages(_booking_report(spark, folder))


def export_interest_report_by_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Export the per-booking report as ordered CSV part files; returns them read back."""
    out = job_folder(spark, "export_interest_report_by_booking", folder)
    report_files.export_rows(interest_report_by_booking(spark, folder), out)
    return report_files.read_rows(spark, out, report_files.BOOKING_EXPORT)


def booking_statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page and line of every row in each booking's printed statement."""
    return statements.booking_statement_pages(_booking_report(spark, folder))


def report_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet column widths for the exported report."""
    report = reports.interest_report(*read_ledger(spark, folder), as_of=_as_of(spark), ordered=False)
    return statements.column_widths(report)


def store_interest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report in the twelve-column decimal(10,2) model; fails, leaving nothing, on overflow."""
    report = reports.interest_report(*read_ledger(spark, folder), as_of=_as_of(spark), keep_receipt=True, ordered=False)
    out = job_folder(spark, "store_interest_report", folder)
    report_files.store_report(report, out)
    return read_current(spark, out)


def export_interest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ordered report as one CSV file with a header; returns the file read back."""
    out = job_folder(spark, "export_interest_report", folder)
    report_files.export_report(interest_report(spark, folder), out, fmt="csv")
    names, kinds = _load_schedule(spark, folder).select("stage_name"), _load_receipts(spark, folder).select("customer_receipt_type")
    return report_files.read_export(spark, out, fmt="csv", line_breaks=report_files.has_line_breaks(names, kinds))


# Summaries of the per-booking report


def booking_interest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: payments, late payments, longest delay and interest owed."""
    return summaries.booking_interest_totals(_booking_report(spark, folder))


def stage_interest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per billed stage: payments, lateness, amount paid and interest earned."""
    return summaries.stage_interest_totals(_booking_report(spark, folder))


def monthly_interest_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment interest by calendar month of payment, for accruals."""
    return summaries.monthly_interest_accrual(_booking_report(spark, folder))


def project_interest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment interest per project payment plan with bookings and stages involved."""
    return summaries.project_interest_summary(_booking_report(spark, folder))


def top_interest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred bookings owing the most interest including GST."""
    return summaries.top_interest_bookings(booking_interest_totals(spark, folder))


def interest_by_receipt_type(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment interest split by how customers paid."""
    return summaries.interest_by_receipt_type(_booking_report(spark, folder))


def interest_rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Total interest over all bookings under several candidate annual rates."""
    return summaries.interest_rate_sensitivity(*read_ledger(spark, folder))


def overdue_unpaid_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Stages past due with no payment at all, and how long they have been overdue."""
    return summaries.overdue_unpaid_stages(*read_ledger(spark, folder), as_of=_as_of(spark))


def overpaid_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-name balances within a booking that go negative."""
    return summaries.overpaid_stages(_booking_report(spark, folder))


def days_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days late per project plan."""
    return summaries.days_late_quantiles(_booking_report(spark, folder))


def approx_late_bookings_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of bookings per project plan that paid late at least once."""
    return summaries.approx_late_bookings_per_project(_booking_report(spark, folder))


def collections_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, stage amounts falling due against receipt amounts received."""
    return summaries.collections_vs_demand(_load_schedule(spark, folder), _load_receipts(spark, folder))


def collections_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Customer payments expected in each of the twelve months after the cut-off, beside what came in."""
    return forecast.collections_forecast(*read_ledger(spark, folder), cut_off=FORECAST_CUT_OFF)


def receipt_status_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking and status, payments and interest resting on receipts not cleared."""
    schedule, allocations, receipts = read_ledger(spark, folder)
    report = reports.interest_report_by_booking(
        schedule, allocations, receipts, as_of=_as_of(spark), extra=["receipt_id"], ordered=False
    )
    return summaries.receipt_status_exposure(report, receipts)


def receivables_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking, the money still open on its stages by how long it has been due."""
    as_of = _as_of(spark) or DEFAULT_AGEING_DATE
    return accounts.receivables_ageing(_load_schedule(spark, folder), _load_allocations(spark, folder), as_of)


def booking_account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking's billed stages and receipts in date order with the balance owed after each."""
    return accounts.booking_account_statement(_load_schedule(spark, folder), _load_receipts(spark, folder))


def allocate_unapplied_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """How money received but not applied would pay each booking's open stages, oldest first."""
    return accounts.allocate_unapplied_receipts(*read_ledger(spark, folder))


def report_as_of_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking and month end, the late-payment interest on payments received up to then."""
    return accounts.report_as_of_history(_booking_report(spark, folder))


# Interest under other terms


def interest_with_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Interest on each payment at the annual rates in force during its delay, beside the report's."""
    return charges.interest_with_rate_history(*read_ledger(spark, folder))


def late_fee_waivers(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that would owe nothing if payments up to a few days late were forgiven, and what that costs."""
    return charges.late_fee_waivers(*read_ledger(spark, folder))


def interest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """One interest invoice per booking and month of payment, numbered within each financial year."""
    return charges.interest_invoices(*read_ledger(spark, folder))


def interest_on_open_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Interest that has built up on overdue money nobody has paid yet."""
    as_of = _as_of(spark) or DEFAULT_AGEING_DATE
    return charges.interest_on_open_stages(_load_schedule(spark, folder), _load_allocations(spark, folder), as_of)


# Receipts and the bank; entries to review


def reconcile_bank_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What the bank statement says became of each receipt, and credits that nobody entered."""
    return bank.reconcile_bank_statement(_load_receipts(spark, folder), load_bank_statement(spark, folder))


def interest_by_clearing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking, interest if payments count on the day their money reached the bank."""
    return bank.interest_by_clearing_date(*read_ledger(spark, folder), load_bank_statement(spark, folder))


def mistyped_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Money far above what its payment plan and stage code normally bill."""
    return review.mistyped_amounts(_load_schedule(spark, folder), _load_allocations(spark, folder))


# How customers pay


def time_to_payment_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment plan, the share of stages still unpaid so many days after they fell due."""
    return behaviour.time_to_payment_curves(*read_ledger(spark, folder), _as_of(spark) or DEFAULT_AGEING_DATE)


def payment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking, the periods of regular payment and the gaps between them."""
    return behaviour.payment_spells(_load_receipts(spark, folder))


def payment_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings in four groups by how late and how much of their bills they pay."""
    features = behaviour.payment_features(*read_ledger(spark, folder), _as_of(spark) or DEFAULT_AGEING_DATE)
    return behaviour.payment_behaviour_segments(materialize(features))


# Streaming


def _stream(spark: SparkSession, job: str, folder: str, stream: str, *lookups: str) -> tuple[str, str]:
    """Path of the streamed table, and the folder where the job's current run keeps its progress and results."""
    path, *others = [f"{folder.rstrip('/')}/{table}.parquet" for table in (stream, *lookups)]
    return path, run_folder(spark, job_folder(spark, job, folder), path, *others)


def streaming_allocation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver each allocation once from a file stream into an append-only table."""
    path, out = _stream(spark, "streaming_allocation_dedup", folder, ALLOCATIONS_TABLE)
    feeds.dedup_allocations_stream(feeds.allocation_stream(spark, path), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def streaming_daily_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Daily receipt counts and amounts kept current from a file stream, late rows included."""
    path, out = _stream(spark, "streaming_daily_collections", folder, RECEIPTS_TABLE)
    feeds.daily_collections_stream(feeds.receipt_stream(spark, path), f"{out}/table", f"{out}/checkpoint")
    return read_current(spark, f"{out}/table")


def streaming_late_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert once per allocation paid 30 or more days late, as allocations stream in."""
    path, out = _stream(spark, "streaming_late_payment_alerts", folder, ALLOCATIONS_TABLE, SCHEDULE_TABLE, RECEIPTS_TABLE)
    feeds.late_payment_alerts_stream(
        feeds.allocation_stream(spark, path),
        _load_schedule(spark, folder),
        _load_receipts(spark, folder),
        f"{out}/table",
        f"{out}/checkpoint",
    )
    return spark.read.parquet(f"{out}/table").drop("batch")


def dormant_booking_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings from which no payment has come for 90 days, kept current as receipts stream in."""
    path, out = _stream(spark, "dormant_booking_alerts", folder, RECEIPTS_TABLE)
    feeds.payment_days_stream(feeds.receipt_stream(spark, path), f"{out}/table", f"{out}/checkpoint")
    return feeds.dormant_bookings(spark.read.parquet(f"{out}/table"), _as_of(spark) or DEFAULT_AGEING_DATE)


def streaming_interest_by_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the per-booking report current while allocations stream in; returns the final report."""
    path, out = _stream(spark, "streaming_interest_by_booking", folder, ALLOCATIONS_TABLE, SCHEDULE_TABLE, RECEIPTS_TABLE)
    feeds.booking_report_stream(
        feeds.allocation_stream(spark, path),
        _load_schedule(spark, folder),
        _load_receipts(spark, folder),
        f"{out}/state",
        f"{out}/checkpoint",
    )
    report = ledger_tables.stored_booking_report(spark, f"{out}/state", _as_of(spark)).drop("receipt_id")
    return report.orderBy(*reports.report_order(by_booking=True))


# Learned fills and scores


def late_payment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stage without a dated payment by its learned chance of being paid late."""
    return models.late_payment_risk(*read_ledger(spark, folder), as_of=_as_of(spark))


def receipt_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing receipt types from mode of payment, bank, transaction text and amounts."""
    return models.receipt_types(_load_receipts(spark, folder))
