"""Streaming jobs give the batch result again after their tables have changed."""

import datetime as dt
import os
import shutil

import pytest

from arrears import jobs
from arrears.plans.report import REPORT_COLUMNS
from arrears.streaming import feeds

D = dt.date
STAGES = "id long, Stage_name string, due_date date, total_paid_amount long, booking_id long"
ALLOCATIONS = "id long, against string, amount long, object_id long, receipt_id long"
RECEIPTS = "id long, amount long, recieved_date date, booking_id long, status string"
stages = [(1, "A", D(2024, 1, 1), 0, 7), (2, "B", D(2024, 1, 1), 0, 8)]
allocations = [(10, "Invoice", 73000, 1, 20), (11, "Invoice", 5000, 2, 21)]
receipts = [(20, 73000, D(2024, 1, 2), 7, None), (21, 5000, D(2024, 2, 29), 8, None)]


class Tables:
    def __init__(self, spark, root):
        self.spark, self.root, self.parts = spark, str(root), 0

    def add(self, table, rows, schema):
        """One more file in the table's folder, written beside it first."""
        self.parts += 1
        aside = f"{self.root}/aside-{self.parts}"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(aside)
        folder = f"{self.root}/{table}.parquet"
        os.makedirs(folder, exist_ok=True)
        part = next(n for n in os.listdir(aside) if n.endswith(".parquet"))
        shutil.copy(f"{aside}/{part}", f"{folder}/part-{self.parts}.parquet")

    def replace(self, table, rows, schema):
        self.spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{self.root}/{table}.parquet")


def check(spark, folder):
    """Compare every stream's result with what the tables hold now."""
    columns = ["booking_id", "schedule_id", "allocation_id", *REPORT_COLUMNS]
    streamed = jobs.streaming_interest_by_booking(spark, folder).select(columns).collect()
    assert streamed == jobs.interest_report_by_booking(spark, folder).select(columns).collect()
    schedule, applied, paid = jobs.read_ledger(spark, folder)
    late = feeds.late_payment_alerts(applied.distinct(), schedule, paid)
    assert sorted(jobs.streaming_late_payment_alerts(spark, folder).collect()) == sorted(late.collect())
    daily = {r.day: (r.receipts, r.amount) for r in jobs.streaming_daily_collections(spark, folder).collect()}
    expected = {}
    for r in paid.collect():
        n, amount = expected.get(r.received_date, (0, 0))
        expected[r.received_date] = (n + 1, amount + r.amount)
    assert daily == expected
    assert sorted(jobs.streaming_allocation_dedup(spark, folder).collect()) == sorted(applied.distinct().collect())


@pytest.fixture
def tables(spark, tmp_path):
    made = Tables(spark, tmp_path)
    made.add("payment_schedule", stages, STAGES)
    made.add("receipt_allocations", allocations, ALLOCATIONS)
    made.add("customer_receipts", receipts, RECEIPTS)
    check(spark, made.root)
    return made


def test_unchanged_and_growing_tables_continue(spark, tables):
    folder = tables.root
    before = jobs._stream(spark, "streaming_allocation_dedup", folder, "receipt_allocations")
    check(spark, folder)
    tables.add("receipt_allocations", [(12, "Invoice", 900, 1, 21), allocations[0]], ALLOCATIONS)
    check(spark, folder)
    assert jobs._stream(spark, "streaming_allocation_dedup", folder, "receipt_allocations") == before


def test_replaced_receipts_and_stages(spark, tables):
    tables.replace("customer_receipts", [(20, 73000, D(2024, 3, 2), 7, None), receipts[1]], RECEIPTS)
    check(spark, tables.root)
    tables.replace("payment_schedule", [stages[0], (2, "B", D(2023, 1, 1), 0, 8)], STAGES)
    check(spark, tables.root)


def test_dormant_bookings(spark, tables):
    folder = tables.root

    def alerts(as_of):
        spark.conf.set("arrears.as_of", as_of)
        try:
            return sorted(tuple(r) for r in jobs.dormant_booking_alerts(spark, folder).collect())
        finally:
            spark.conf.unset("arrears.as_of")

    first = (7, D(2024, 1, 2), D(2024, 4, 1), 1)
    assert alerts("2024-03-31") == []
    assert alerts("2024-04-01") == [first]
    assert alerts("2024-05-29") == [first, (8, D(2024, 2, 29), D(2024, 5, 29), 1)]
    # A receipt entered late fills one gap; bounced, undated and later ones don't count.
    odd = [(23, 1, D(2024, 5, 1), 7, " Bounced"), (24, 1, None, 7, None), (25, 1, D(2024, 6, 1), 7, None), (26, 1, D(2024, 1, 1), None, None)]
    tables.add("customer_receipts", [(22, 1, D(2024, 3, 15), 8, "Pending"), *odd], RECEIPTS)
    assert alerts("2024-05-29") == [first]
