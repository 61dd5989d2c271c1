import os

from arrears.plans.report import REPORT_COLUMNS, interest_report_by_booking
from arrears.sinks.ledger_tables import stored_booking_report
from arrears.streaming import feeds
from tests.ledgers import AS_OF, ledger
from tests.random_ledgers import random_ledger


def _write_in_batches(spark, rows, ddl, folder, parts):
    df = spark.createDataFrame(rows, ddl)
    for i in range(parts):
        df.where(f"pmod(hash(id), {parts}) = {i}").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


ALLOC_DDL = "id long, against string, amount long, object_id long, receipt_id long"


def test_dedup_stream_survives_restart(spark, tmp_path):
    _, a, _ = random_ledger(8)
    src = str(tmp_path / "src")
    os.makedirs(src)
    half = len(a) // 2
    spark.createDataFrame(a[:half], ALLOC_DDL).write.parquet(os.path.join(src, "b1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_src = os.path.join(src, "*")
    feeds.dedup_allocations_stream(feeds.allocation_stream(spark, stream_src), out, ckpt)
    # a later batch repeats rows already delivered
    spark.createDataFrame(a[half:] + a[:5], ALLOC_DDL).write.parquet(os.path.join(src, "b2"))
    feeds.dedup_allocations_stream(feeds.allocation_stream(spark, stream_src), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == len({x[0] for x in a})
    assert got.select("id").distinct().count() == got.count()


def test_booking_report_stream_equals_batch_report(spark, tmp_path):
    s, a, r = random_ledger(31, stages=15, allocations=50, bookings=3)
    sch, al, rc = ledger(spark, s, a, r)
    src = str(tmp_path / "src")
    _write_in_batches(spark, a, ALLOC_DDL, src, 3)
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream = feeds.allocation_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    feeds.booking_report_stream(stream, sch, rc, root, ckpt)
    # restarting from the checkpoint with nothing new changes nothing
    feeds.booking_report_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, root, ckpt)
    cols = ["booking_id", "schedule_id", "allocation_id"] + REPORT_COLUMNS
    got = stored_booking_report(spark, root, AS_OF)
    assert _rows(got, cols) == _rows(interest_report_by_booking(sch, al, rc, as_of=AS_OF), cols)


def test_first_payments_give_the_report_in_one_version(spark, tmp_path):
    s, a, r = random_ledger(32, stages=9, allocations=20, bookings=3)
    sch, al, rc = ledger(spark, s, a, r)
    src, root = str(tmp_path / "src"), tmp_path / "state"
    _write_in_batches(spark, a, ALLOC_DDL, src, 1)
    feeds.booking_report_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, str(root), str(tmp_path / "ckpt"))
    assert len(list(root.glob("v-*"))) == 1
    cols = ["booking_id", "schedule_id", "allocation_id"] + REPORT_COLUMNS
    assert _rows(stored_booking_report(spark, str(root), AS_OF), cols) == _rows(interest_report_by_booking(sch, al, rc, as_of=AS_OF), cols)


def test_repeats_and_missing_keys_in_a_stream_give_the_full_report(spark, tmp_path):
    """Rows repeat within a batch and in a later one; stages, receipts and payments lack keys."""
    s = [(1, "Roof", AS_OF, 1000, 7), (2, None, None, None, None)]
    a = [(10, "Invoice", 400, 1, 5), (11, "Advance", 50, None, 5), (12, None, None, 2, None), (13, None, 1, None, None)]
    sch, al, rc = ledger(spark, s, a, [(5, AS_OF, "Loan", 7)])
    src, root, checkpoint = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for n, rows in enumerate([a[:2] * 3, a[1:] * 2]):
        spark.createDataFrame(rows, ALLOC_DDL).write.parquet(os.path.join(src, f"b{n}"))
        feeds.booking_report_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, root, checkpoint)
    cols = ["booking_id", "schedule_id", "allocation_id"] + REPORT_COLUMNS
    assert _rows(stored_booking_report(spark, root, AS_OF), cols) == _rows(interest_report_by_booking(sch, al, rc, as_of=AS_OF), cols)


def test_stages_are_reported_before_any_payment(spark, tmp_path):
    sch, _, rc = ledger(spark, [(1, "Roof", AS_OF, 1000, 7)], [], [])
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    spark.createDataFrame([], ALLOC_DDL).write.parquet(os.path.join(src, "b1"))
    feeds.booking_report_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, root, str(tmp_path / "ckpt"))
    assert [(x.schedule_id, x.allocation_id) for x in stored_booking_report(spark, root).collect()] == [(1, None)]


def test_daily_collections_count_late_rows_in_their_day(spark, tmp_path):
    _, _, r = random_ledger(9)
    ddl = "id long, recieved_date date, customer_receipt_tpye string, booking_id long"
    rows = [(i, d, t, b) for (i, d, t, b) in r]
    src = str(tmp_path / "src")
    _write_in_batches(spark, rows, ddl, src, 2)
    table, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    stream = feeds.receipt_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    feeds.daily_collections_stream(stream, table, ckpt)
    from arrears.sinks.versioned import read_current

    got = {x.day: x.receipts for x in read_current(spark, table).collect()}
    expected: dict = {}
    for _, d, _, _ in rows:
        if d is not None:
            expected[d] = expected.get(d, 0) + 1
    assert got == expected


def test_alerts_are_emitted_once_per_allocation(spark, tmp_path):
    import datetime as dt

    d = dt.date
    schedule = [(1, "A", d(2024, 1, 1), 100, 7), (2, "B", d(2024, 6, 1), 100, 7)]
    receipts = [(10, d(2024, 3, 1), "Online", 7), (11, d(2024, 6, 10), "Online", 7)]
    allocs = [(100, "Invoice", 73000, 1, 10), (101, "Invoice", 5, 2, 11), (102, "Invoice", None, 1, 10)]
    sch, _, rc = ledger(spark, schedule, allocs, receipts)
    src = str(tmp_path / "src")
    spark.createDataFrame(allocs[:2], ALLOC_DDL).write.parquet(os.path.join(src, "b1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feeds.late_payment_alerts_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, out, ckpt)
    # the next delivery repeats allocation 100 and adds one with no amount
    spark.createDataFrame([allocs[0], allocs[2]], ALLOC_DDL).write.parquet(os.path.join(src, "b2"))
    feeds.late_payment_alerts_stream(feeds.allocation_stream(spark, os.path.join(src, "*")), sch, rc, out, ckpt)
    got = sorted((r.allocation_id, r.days_late, r.interest) for r in spark.read.parquet(out).collect())
    assert got == [(100, 60, 1230), (102, 60, None)]
