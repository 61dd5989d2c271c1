"""Balances of ledgers in which every advance pairs with every stage."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arrears.operators import advances
from arrears.plans.report import REPORT_COLUMNS, interest_report
from tests.ledgers import ledger
from tests.model import model_report
from tests.random_ledgers import random_ledger

COLS = REPORT_COLUMNS[:7] + REPORT_COLUMNS[8:] + ["schedule_id", "allocation_id"]


@pytest.mark.parametrize("item_rows, task_rows, seed", [(1, 4, 1), (3, 10, 2), (20, 40, 4)])
def test_rows_made_by_many_tasks_follow_the_report(spark, monkeypatch, item_rows, task_rows, seed):
    monkeypatch.setattr(advances, "ITEM_ROWS", item_rows)
    monkeypatch.setattr(advances, "TASK_ROWS", task_rows)
    s, a, r = random_ledger(seed, stages=15, allocations=60, hot=True)
    as_of = dt.date(2023, 3, 1)  # payments without a receipt are shown between others
    got = interest_report(*ledger(spark, s, a, r), as_of=as_of, numbered=True).collect()
    expected = model_report(s, a, r, as_of)
    assert [tuple(x[c] for c in COLS) for x in got] == [tuple(x[c] for c in COLS) for x in expected]
    assert [x.row_number for x in got] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("item_rows, task_rows, seed", [(1, 4, 5), (20, 40, 6)])
def test_rows_in_no_order_are_the_same(spark, monkeypatch, item_rows, task_rows, seed):
    monkeypatch.setattr(advances, "ITEM_ROWS", item_rows)
    monkeypatch.setattr(advances, "TASK_ROWS", task_rows)
    s, a, r = random_ledger(seed, stages=15, allocations=60, hot=True)
    as_of = dt.date(2023, 3, 1)
    got = interest_report(*ledger(spark, s, a, r), as_of=as_of, ordered=False).collect()
    expected = model_report(s, a, r, as_of)
    assert sorted((tuple(x[c] for c in COLS) for x in got), key=repr) == sorted((tuple(x[c] for c in COLS) for x in expected), key=repr)


def test_payments_are_read_once_to_count_the_advances_before_them(spark):
    day = dt.date(2024, 1, 1)
    dates = spark.createDataFrame([(day,), (day + dt.timedelta(2),)], "received_date date")
    ranked = spark.createDataFrame([(day, 4), (day, 6), (day + dt.timedelta(1), 1)], "received_date date, allocation_id long")
    received = F.when(F.col("id") < 9, F.date_add(F.lit(day), (F.col("id") % 2 * 2).cast("int")))
    paid = spark.range(4, 10).select(F.col("id").alias("allocation_id"), received.alias("received_date"))
    counted = advances._count_advances_before(paid, dates, ranked, F.col("received_date"), "slot")
    assert {r.allocation_id: r.slot for r in counted.collect()} == {4: 0, 5: 3, 6: 1, 7: 3, 8: 2, 9: 0}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Range (4, 10") == 1
