"""Late-payment interest reporting for staged payment plans, on Spark.

A payment schedule bills each booking in stages, customers pay by receipts,
and allocation rows link parts of receipts to stages (or hold them as
advances). This package turns those three ledgers into the late-payment
interest report and the checks, summaries, statements and exports built on
it. Every job is a DataFrame plan, so Catalyst and the cluster do the work.
"""

from arrears.plans.report import interest_report, interest_report_by_booking
from arrears.schemas import ALLOCATIONS, RECEIPTS, SCHEDULE
from arrears.sources import read_ledger, scan_allocations, scan_receipts, scan_schedule

__all__ = [
    "ALLOCATIONS",
    "RECEIPTS",
    "SCHEDULE",
    "interest_report",
    "interest_report_by_booking",
    "read_ledger",
    "scan_allocations",
    "scan_receipts",
    "scan_schedule",
]
