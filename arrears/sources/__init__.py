"""Readers that turn ledger sources into DataFrames of the declared schemas."""

from arrears.sources.tables import (
    conform,
    load_bank_statement,
    load_customer_receipts,
    load_payment_schedule,
    load_receipt_allocations,
    read_ledger,
    scan_allocations,
    scan_receipts,
    scan_schedule,
)

__all__ = [
    "conform",
    "load_bank_statement",
    "load_customer_receipts",
    "load_payment_schedule",
    "load_receipt_allocations",
    "read_ledger",
    "scan_allocations",
    "scan_receipts",
    "scan_schedule",
]
