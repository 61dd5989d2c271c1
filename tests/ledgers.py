"""Small ledgers built by the tests. All names, ids and amounts are made up."""

import datetime as dt

from pyspark.sql import SparkSession

from arrears.sources import scan_allocations, scan_receipts, scan_schedule

D = dt.date

SCHEDULE_DDL = "id long, Stage_name string, due_date date, total_paid_amount long, booking_id long"
ALLOC_DDL = "id long, against string, amount long, object_id long, receipt_id long"
RECEIPT_DDL = "id long, recieved_date date, customer_receipt_tpye string, booking_id long"

GOLDEN_SCHEDULE = [
    (1, "Foundation", D(2024, 1, 10), 500000, 7),
    (2, "Roof", D(2024, 3, 1), 300000, 7),
    (3, "Handover", D(2024, 6, 1), 200000, 7),
    (4, "Handover", D(2024, 7, 1), 90000, 8),
]
GOLDEN_ALLOCATIONS = [
    (11, "Invoice", 100000, 1, 101),
    (12, "Invoice", 73000, 1, 102),
    (13, "Invoice", 327000, 1, 103),
    (14, "Invoice", 250000, 2, 103),
    (15, "Invoice", 60000, 2, 999),
    (16, "Invoice", 90000, 4, 104),
    (17, "Invoice", 5000, None, 104),
    (18, "Invoice", 7000, 42, 104),
    (19, "Advance", 40000, None, 105),
]
GOLDEN_RECEIPTS = [
    (101, D(2024, 1, 5), "Cheque", 7),
    (102, D(2024, 1, 11), "Online", 7),
    (103, D(2024, 3, 1), "Loan", 7),
    (104, D(2024, 7, 31), "Online", 8),
    (105, D(2024, 4, 15), "Cash", 7),
]
AS_OF = D(2024, 12, 31)


def ledger(spark: SparkSession, schedule, allocations, receipts):
    return (
        scan_schedule(spark.createDataFrame(schedule, SCHEDULE_DDL)),
        scan_allocations(spark.createDataFrame(allocations, ALLOC_DDL)),
        scan_receipts(spark.createDataFrame(receipts, RECEIPT_DDL)),
    )


def golden(spark: SparkSession, with_advance: bool = True):
    allocs = GOLDEN_ALLOCATIONS if with_advance else [a for a in GOLDEN_ALLOCATIONS if a[0] != 19]
    return ledger(spark, GOLDEN_SCHEDULE, allocs, GOLDEN_RECEIPTS)
