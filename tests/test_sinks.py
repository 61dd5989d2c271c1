import datetime as dt
import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from arrears.plans.report import REPORT_COLUMNS, interest_report, interest_report_by_booking
from arrears.sinks import ledger_tables, versioned
from arrears.sinks.versioned import current_version, publish, read_current
from tests.ledgers import AS_OF, golden, ledger
from tests.random_ledgers import random_ledger


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_publish_is_atomic_and_rerun_gives_same_tables(spark, tmp_path):
    root = str(tmp_path / "ledger")
    s, a, r = golden(spark)
    first = {x["table"]: x["rows"] for x in ledger_tables.publish_ledger(s, a.unionByName(a), r, root).collect()}
    assert first == {"stages": 4, "allocations": 9, "receipts": 5}
    v1 = current_version(spark, f"{root}/allocations")
    snap = _rows(read_current(spark, f"{root}/allocations"), ["id", "amount"])
    ledger_tables.publish_ledger(s, a, r, root)
    assert current_version(spark, f"{root}/allocations") != v1
    assert _rows(read_current(spark, f"{root}/allocations"), ["id", "amount"]) == snap


def test_versioned_reader_sees_whole_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    publish(spark.range(3), root)
    publish(spark.range(5), root)
    assert read_current(spark, root).count() == 5


def test_incremental_refresh_equals_full_report(spark, tmp_path):
    s, a, r = random_ledger(21, stages=20, allocations=60, bookings=4)
    sch, al, rc = ledger(spark, s, a, r)
    ids = sorted({x[0] for x in a})
    cut = ids[len(ids) // 2]
    root = str(tmp_path / "state")
    ledger_tables.store_booking_report(sch, al.where(f"id <= {cut}"), rc, root)
    batch = al.where(f"id > {cut}")
    refreshed = ledger_tables.refresh_booking_report(root, batch, sch, rc, as_of=AS_OF)
    cols = ["booking_id", "schedule_id", "allocation_id"] + REPORT_COLUMNS
    full = interest_report_by_booking(sch, al, rc, as_of=AS_OF)
    assert _rows(refreshed, cols) == _rows(full, cols)
    again = ledger_tables.refresh_booking_report(root, batch, sch, rc, as_of=AS_OF)
    assert _rows(again, cols) == _rows(full, cols)


def test_failed_publish_keeps_the_previous_version(spark, tmp_path):
    root = str(tmp_path / "t")
    publish(spark.range(3), root)
    before = current_version(spark, root)
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(failing, root)
    assert current_version(spark, root) == before
    assert read_current(spark, root).count() == 3


# Made-up texts that are awkward in CSV.
AWKWARD = ["", None, "\\E", "\\", "\\N", "a\nb", "a\r\nb", "\r", ' "x", y ', '"', "é – ²", " ", ",", "#1", "NULL", "\t", "a\\"]


def moved_ledger(spark):
    """Two bookings with one stage each; allocation 10 pays booking 7's stage and later booking 8's."""
    day = dt.date(2024, 1, 1)
    s = [(1, "On Booking", day, 1000, 7), (2, "On Booking", day, 1000, 8), (3, "On Booking", day, 500, 9)]
    r = [(5, dt.date(2024, 3, 1), "Loan", 7)]
    before = ledger(spark, s, [(10, "Invoice", 400, 1, 5), (11, "Invoice", 5, 3, 5)], r)
    return before, ledger(spark, s, [(10, "Invoice", 400, 2, 5)], r)[1]


whole_report = ledger_tables._undated_report


def failing_report(*args, **kw):
    """The report with a row that can't be written, so that a refresh stops after writing the allocations."""
    return whole_report(*args, **kw).withColumn("due_date", F.raise_error(F.lit("stop")).cast("date"))


STOPS = {
    "never": None,
    "between tables": (ledger_tables, "_undated_report", failing_report),
    "before the switch": (versioned, "point_to", lambda *_: 1 / 0),
}


@pytest.mark.parametrize("stop", STOPS.values(), ids=STOPS)
def test_a_stopped_refresh_never_counts_a_moved_payment_twice(spark, tmp_path, monkeypatch, stop):
    (s, a, r), batch = moved_ledger(spark)
    root = str(tmp_path / "state")
    ledger_tables.store_booking_report(s, a, r, root)

    def paid():
        rows = ledger_tables.stored_booking_report(spark, root, AS_OF).where("allocation_id = 10").collect()
        return [(x.booking_id, x.received_amount) for x in rows]

    if stop:
        with monkeypatch.context() as stopped:
            stopped.setattr(*stop)
            with pytest.raises((ZeroDivisionError, SparkRuntimeException)):
                ledger_tables.refresh_booking_report(root, batch, s, r)
        assert paid() == [(7, 400)]
    for _ in range(2):
        ledger_tables.refresh_booking_report(root, batch, s, r)
        assert paid() == [(8, 400)]


def test_untouched_bookings_keep_their_rows_and_stored_rows_do_not_age(spark, tmp_path):
    (s, a, r), batch = moved_ledger(spark)
    root = str(tmp_path / "state")
    ledger_tables.store_booking_report(s, a, r, root)
    later_due = s.withColumn("due_date", F.date_add("due_date", 1))
    fresh = ledger_tables.refresh_booking_report(root, batch, later_due, r, as_of="2024-12-31")
    assert {(x.booking_id, x.due_date.day) for x in fresh.collect()} == {(7, 2), (8, 2), (9, 1)}
    unpaid = fresh.where("allocation_id IS NULL").collect()
    assert [(x.booking_id, str(x.received_date)) for x in unpaid] == [(7, "2024-12-31")]
    later = ledger_tables.stored_booking_report(spark, root, "2025-01-01").where("allocation_id IS NULL").collect()
    assert [str(x.received_date) for x in later] == ["2025-01-01"]


def test_a_refresh_with_missing_bookings_and_repeats_equals_the_full_report(spark, tmp_path):
    """Stages and receipts without a booking, a payment that moves between stages, and rows that come twice."""
    day = dt.date(2024, 1, 1)
    s = [(1, "Roof", day, 900, None), (2, None, None, None, 7), (3, "Roof", day, 500, 8), (4, "Roof", day, 100, None)]
    r = [(5, day, "Loan", None), (6, None, None, 7), (7, dt.date(2024, 3, 1), "Loan", 8)]
    first = [(10, "Invoice", 400, 1, 5), (11, "Advance", 50, None, 6), (12, None, None, 3, 99), (13, "Invoice", 5, 3, 7), (13, "Invoice", 5, 3, 7)]
    batch = [(10, "Invoice", 400, 2, 5), (14, "Advance", 60, None, 5), (15, None, 1, None, None), (15, None, 1, None, None), (16, "Advance", 7, None, 7)]
    root = str(tmp_path / "state")
    sch, al, rc = ledger(spark, s, first, r)
    ledger_tables.store_booking_report(sch, al, rc, root)
    cols = ["booking_id", "schedule_id", "allocation_id"] + REPORT_COLUMNS
    full = _rows(interest_report_by_booking(*ledger(spark, s, first[1:] + batch, r), as_of=AS_OF), cols)
    for _ in range(2):
        refreshed = ledger_tables.refresh_booking_report(root, ledger(spark, s, batch, r)[1], sch, rc, as_of=AS_OF)
        assert _rows(refreshed, cols) == full
        assert sorted(x.id for x in read_current(spark, root, "allocations").collect()) == [10, 11, 12, 13, 14, 15, 16]


def test_a_refresh_picks_out_the_touched_bookings_once(spark, tmp_path, monkeypatch):
    """The report reads its stages and allocations several times; each time they would be joined again."""
    (s, a, r), batch = moved_ledger(spark)
    root = str(tmp_path / "state")
    ledger_tables.store_booking_report(s, a, r, root)
    plans = []

    def report(stages, allocations, receipts, **kw):
        plans.extend(x._jdf.queryExecution().optimizedPlan().toString() for x in (stages, allocations))
        return whole_report(stages, allocations, receipts, **kw)

    monkeypatch.setattr(ledger_tables, "_undated_report", report)
    ledger_tables.refresh_booking_report(root, batch, s, r)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_reruns_leave_two_versions(spark, tmp_path):
    (tmp_path / "t" / "v-other").mkdir(parents=True)  # stands for another process's version, which stays
    for n in range(5):
        publish(spark.range(n), str(tmp_path / "t"))
    versions = {p.name for p in (tmp_path / "t").glob("v-*")}
    assert len(versions) == 3 and "v-other" in versions
    assert read_current(spark, str(tmp_path / "t")).count() == 4
