"""The collections forecast knows nothing after its cut-off and beats a flat forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arrears.plans.forecast import collections_forecast
from arrears.sources import read_ledger

CUT_OFF = dt.date(2023, 12, 31)
STAGES = "id long, due_date date, total_amount long"
ALLOCATIONS = "id long, against string, amount long, object_id long, receipt_id long"
RECEIPTS = "id long, received_date date, amount long"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_errors_are_at_most_half_of_a_flat_forecast(spark, data_dir, size):
    tables = read_ledger(spark, os.path.join(data_dir, size))
    rows = collections_forecast(*tables, cut_off=CUT_OFF).orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2024, m, 1) for m in range(1, 13)]
    flat = tables[2].where("received_date BETWEEN '2023-01-01' AND '2023-12-31'").agg(F.sum("amount")).first()[0] / 12
    error, flat_error = sum(abs(r.forecast - r.actual) for r in rows), sum(abs(flat - r.actual) for r in rows)
    print(size, error / flat_error)
    assert error <= flat_error / 2


def test_later_receipts_change_only_what_came_in(spark, data_dir):
    stages, allocations, receipts = read_ledger(spark, os.path.join(data_dir, "sf0.001"))

    def result(receipts, allocations):
        return {r.month: (r.forecast, r.actual) for r in collections_forecast(stages, allocations, receipts, cut_off=CUT_OFF).collect()}

    known = receipts.where(F.col("received_date") <= F.lit(CUT_OFF))
    whole = result(receipts, allocations)
    early = result(known, allocations.join(known.select(F.col("id").alias("receipt_id")), "receipt_id", "left_semi"))
    assert {m: f for m, (f, _) in early.items()} == {m: f for m, (f, _) in whole.items()}
    assert all(actual == 0 for _, actual in early.values()) and any(actual for _, actual in whole.values())


def test_worked_months(spark):
    """Half of each stage is paid in its month and half in the next one; made-up amounts."""
    due = [dt.date(2022 + m // 12, m % 12 + 1, 5) for m in range(27)]
    stages = [(i, d, 100) for i, d in enumerate(due)] + [(90, None, 100), (91, due[0], None)]
    paid = [(2 * i + late, i, due[i + late]) for i in range(24) for late in (0, 1) if due[i + late] <= CUT_OFF]
    allocations = [(n, "Invoice", 50, stage, n) for n, stage, _ in paid]
    receipts = [(n, day, 50) for n, _, day in paid] + [(900, dt.date(2024, 2, 9), 70), (901, dt.date(2024, 2, 10), None), (902, None, 5)]
    tables = [
        spark.createDataFrame(stages, STAGES),
        spark.createDataFrame(allocations + allocations[:9], ALLOCATIONS),
        spark.createDataFrame(receipts, RECEIPTS),
    ]
    rows = collections_forecast(*tables, cut_off=CUT_OFF, months=5).orderBy("month").collect()
    assert [(r.month.month, r.forecast, r.actual) for r in rows] == [(1, 100, 0), (2, 100, 70), (3, 100, 0), (4, 50, 0), (5, 0, 0)]
    nothing = collections_forecast(*[t.limit(0) for t in tables], cut_off=CUT_OFF, months=2).collect()
    assert [(r.forecast, r.actual) for r in nothing] == [(0, 0), (0, 0)]
