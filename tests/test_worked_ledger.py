"""Jobs over one small invented ledger, with every expected row worked out by hand.

73,000 paid one day late carries 20.5 of interest, 200 paid 28 days late 1.57.
Allocation 10 is delivered twice, 12 and 15 use another booking's receipt, 13
is an unapplied advance whose receipt is missing, and 14 only looks like one.
"""

import datetime as dt
import os

import pytest

from arrears import jobs
from arrears.plans.accounts import allocate_unapplied_receipts
from arrears.sources import scan_allocations, scan_receipts, scan_schedule

D = dt.date
STAGES = [
    (1, "On Booking", D(2024, 1, 10), 200000, 73000, 127000, 7, 100),
    (2, "On Booking", D(2024, 2, 1), 100000, 50, 1, 7, 100),
    (3, "Slab", D(2024, 3, 1), 500, 100, 400, 8, 100),
    (4, None, None, None, None, 5, None, None),
]
ALLOCATIONS = [
    (10, "Invoice", 73000, 1, 93, 20),
    (10, "Invoice", 73000, 1, 93, 20),
    (11, "Invoice", 900, 3, 93, 21),
    (12, "Invoice", 200, 2, 93, 21),
    (13, "Advance", 5, None, None, 22),
    (14, "advance", 7, None, None, 20),
    (15, "Invoice", 150, 3, 93, 20),
]
RECEIPTS = [
    (20, 73000, D(2024, 1, 11), "Cleared", D(2024, 1, 12), 7, "Loan"),
    (21, 900, D(2024, 2, 29), " BOUNCED ", D(2024, 4, 15), 8, " loan"),
]

EXPECTED = {
    "deduplicate_allocations": sorted(set(ALLOCATIONS)),
    "unallocated_advances": [(13, 5, 22, None, None)],
    "ledger_order": [
        (1, 13, "On Booking", D(2024, 1, 10), None, 1),
        (1, 10, "On Booking", D(2024, 1, 10), D(2024, 1, 11), 2),
        (2, 13, "On Booking", D(2024, 2, 1), None, 3),
        (2, 12, "On Booking", D(2024, 2, 1), D(2024, 2, 29), 4),
        (3, 13, "Slab", D(2024, 3, 1), None, 1),
        (3, 15, "Slab", D(2024, 3, 1), D(2024, 1, 11), 2),
        (3, 11, "Slab", D(2024, 3, 1), D(2024, 2, 29), 3),
        (4, 13, None, None, None, 1),
    ],
    "shared_stage_name_groups": [("On Booking", 2, 1, 1), ("Slab", 1, 1, 0), (None, 1, 0, 0)],
    "busiest_stage_names": [(1, "On Booking", 4), (2, "Slab", 3), (3, None, 1)],
    "advance_fan_out_impact": [(13, 4, 0, 0, 0)],
    "receipt_allocation_mismatch": [(20, 73000, 73157, -157), (21, 900, 1100, -200)],
    "bounced_receipt_allocations": [(11, 3, 21, " BOUNCED ", 900), (12, 2, 21, " BOUNCED ", 200)],
    "cross_booking_allocations": [(12, 2, 7, 21, 8, 200), (15, 3, 8, 20, 7, 150)],
    "late_entered_receipts": [(21, D(2024, 2, 29), D(2024, 4, 15), 46)],
    "stale_stage_balances": [(2, 1, 99950)],
    "stage_interest_totals": [
        (1, 7, "On Booking", 1, 1, 73000, 21, 4, 24),
        (2, 7, "On Booking", 1, 1, 200, 2, 0, 2),
        (3, 8, "Slab", 2, 0, 1050, 0, 0, 0),
        (4, None, None, 0, 0, 0, 0, 0, 0),
    ],
    "booking_interest_totals": [(7, 2, 2, 28, 23, 4, 26), (8, 2, 0, 0, 0, 0, 0), (None, 0, 0, None, 0, 0, 0)],
    "top_interest_bookings": [(1, 7, 26, 23, 4), (2, 8, 0, 0, 0)],
    "monthly_interest_accrual": [(D(2024, 1, 1), 2, 1, 21, 4, 24), (D(2024, 2, 1), 2, 1, 2, 0, 2)],
    "project_interest_summary": [(100, 2, 3, 2, 23, 4, 26), (None, 0, 1, 0, 0, 0, 0)],
    "interest_by_receipt_type": [("Loan", 2, 1, 73150, 21, 4, 24), (" loan", 2, 1, 1100, 2, 0, 2), (None, 1, 0, 0, 0, 0, 0)],
    "overpaid_stages": [(8, "Slab", -50, 1)],
    "receivables_ageing": [(7, 0, 0, 0, 0, 226800, 0, 226800)],
    "booking_account_statement": [
        (7, 1, D(2024, 1, 10), "stage", 1, 200000, 0, 200000),
        (7, 2, D(2024, 1, 11), "receipt", 20, 0, 73000, 127000),
        (7, 3, D(2024, 2, 1), "stage", 2, 100000, 0, 227000),
        (8, 1, D(2024, 3, 1), "stage", 3, 500, 0, 500),
        (None, 1, None, "stage", 4, 0, 0, 0),
    ],
    "report_as_of_history": [
        (D(2024, 1, 31), 7, 1, 1, 1, 21, 4, 24),
        (D(2024, 2, 29), 7, 2, 2, 28, 23, 4, 26),
        (D(2024, 1, 31), 8, 1, 0, 0, 0, 0, 0),
        (D(2024, 2, 29), 8, 2, 0, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    tables = {
        "payment_schedule": (STAGES, "id long, Stage_name string, due_date date, total_amount long, total_paid_amount long, "
                                     "total_balance_amount long, booking_id long, payment_schedule_id long"),
        "receipt_allocations": (ALLOCATIONS, "id long, against string, amount long, object_id long, content_type_id long, receipt_id long"),
        "customer_receipts": (RECEIPTS, "id long, amount long, recieved_date date, status string, created_on date, booking_id long, "
                                        "customer_receipt_tpye string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


@pytest.mark.parametrize("job", EXPECTED)
def test_job_gives_the_worked_rows(spark, folder, job):
    rows = [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()]
    assert sorted(rows, key=repr) == sorted(EXPECTED[job], key=repr)


def test_interest_on_each_amount_and_day_count(spark, folder):
    rows = {(r.amount, r.days): (r.interest, r.gst, r.total) for r in jobs.interest_on_amounts(spark, folder).collect()}
    assert len(rows) == 6 * 6
    assert rows[73000, 1] == (21, 4, 24)
    assert rows[200, 30] == (2, 0, 2)
    assert rows[73000, 0] == (0, 0, 0)


def test_unapplied_money_pays_the_oldest_stages_first(spark):
    day = D(2024, 1, 1)
    stages = [(2, day, 500, 7), (1, day, 120, 7), (3, None, 10, 7), (4, day, 90, 8), (5, day, 90, None)]
    money = [(11, day, 100, 7, None), (12, day, 260, 7, "Cleared"), (13, None, 0, 7, None), (14, day, 500, 8, "cancelled "), (15, day, 9, None, None)]
    schedule = scan_schedule(spark.createDataFrame(stages, "id long, due_date date, total_amount long, booking_id long"))
    receipts = scan_receipts(spark.createDataFrame(money, "id long, received_date date, amount long, booking_id long, status string"))
    applied = scan_allocations(spark.createDataFrame([(1, "Invoice", 20, 2, 12)], "id long, against string, amount long, object_id long, receipt_id long"))
    paid = allocate_unapplied_receipts(schedule, applied, receipts).collect()
    assert sorted((r.receipt_id, r.schedule_id, r.amount) for r in paid) == [(11, 1, 90), (11, 3, 10), (12, 1, 30), (12, 2, 210)]
