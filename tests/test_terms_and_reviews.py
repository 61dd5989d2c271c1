"""Interest under other terms, bank reconciliation, payment behaviour and reviews of entries."""

import csv
import datetime as dt
import decimal
import io
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import bank, behaviour, charges, review
from arrears.sources import scan_allocations, scan_receipts, scan_schedule
from tests.ledgers import ledger

D = dt.date
TABLES = ["payment_schedule", "receipt_allocations", "customer_receipts", "bank_statement"]
CASES = [
    (jobs.interest_with_rate_history, charges.INTEREST_WITH_RATE_HISTORY_SQL),
    (jobs.late_fee_waivers, charges.LATE_FEE_WAIVERS_SQL),
    (jobs.interest_invoices, charges.INTEREST_INVOICES_SQL),
    (jobs.interest_on_open_stages, charges.INTEREST_ON_OPEN_STAGES_SQL),
    (jobs.reconcile_bank_statement, bank.RECONCILE_BANK_STATEMENT_SQL),
    (jobs.interest_by_clearing_date, bank.INTEREST_BY_CLEARING_DATE_SQL),
    (jobs.mistyped_amounts, review.MISTYPED_AMOUNTS_SQL),
    (jobs.time_to_payment_curves, behaviour.TIME_TO_PAYMENT_CURVES_SQL),
    (jobs.payment_spells, behaviour.PAYMENT_SPELLS_SQL),
]


def plain(value):
    if isinstance(value, decimal.Decimal):
        return int(value)
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    found = job(spark, folder)
    expected = con.execute(sql)
    assert found.columns == [d[0] for d in expected.description]
    assert Counter(tuple(map(plain, r)) for r in found.collect()) == Counter(tuple(map(plain, r)) for r in expected.fetchall())


def test_each_day_is_charged_at_its_own_rate(spark):
    # 365,000 paid 4 days late: 3 days at 10 %, one at 20 %, so 10 * (3 * 10 + 20) = 500 of interest.
    stages = [(1, "A", D(2024, 1, 1), 0, 7)]
    allocations = [(10, "Invoice", 365000, 1, 20), (11, "Invoice", 365000, 1, 21), (12, "Invoice", -365000, 1, 20), (13, "Invoice", 5, 1, 99)]
    receipts = [(20, D(2024, 1, 5), None, 7), (21, D(2023, 12, 1), None, 7)]
    rates = ((None, 10), (D(2024, 1, 5), 20))
    tables = ledger(spark, stages, allocations, receipts)
    rows = {r.allocation_id: tuple(r)[3:] for r in charges.interest_with_rate_history(*tables, rates).collect()}
    assert rows == {10: (4, 500, 90, 590, 590 - 484), 11: (0, 0, 0, 0, 0), 12: (4, -500, -90, -590, -590 + 484), 13: (None,) * 5}
    single = charges.interest_with_rate_history(*tables, ((None, "10.25"), (D(2024, 1, 3), "10.25")))
    assert {r.difference for r in single.collect()} == {0, None}


def test_spells_end_after_the_longest_pause(spark):
    days = [(1, 0, "Cleared"), (2, 90, None), (3, 181, " BOUNCED"), (4, 181, "Pending"), (5, 181, "Cleared"), (6, None, "Cleared")]
    rows = [(i, None if d is None else D(2024, 1, 1) + dt.timedelta(d), s, 10, 7) for i, d, s in days]
    receipts = scan_receipts(spark.createDataFrame(rows, "id long, received_date date, status string, amount long, booking_id long"))
    found = sorted(tuple(r) for r in behaviour.payment_spells(receipts).collect())
    assert found == [(7, 1, D(2024, 1, 1), D(2024, 3, 31), 2, 20, None), (7, 2, D(2024, 6, 30), D(2024, 6, 30), 2, 20, 91)]


def test_open_stages_leave_the_curve_when_they_are_no_longer_followed(spark):
    due = D(2024, 12, 1)
    stages = [(1, due, 100, 1), (2, due, 100, 1), (3, D(2024, 12, 26), 100, 1), (4, due, 100, 1), (5, D(2025, 1, 1), 100, 1)]
    schedule = scan_schedule(spark.createDataFrame(stages, "id long, due_date date, total_amount long, payment_schedule_id long"))
    # Stage 1 is paid in two parts by day 4, stage 2 on day 10; stage 3 is open and followed for 5 days, stage 4 for 30.
    applied = [(1, 60, 1, 1), (2, 40, 1, 2), (2, 40, 1, 2), (3, 150, 2, 3), (4, 99, 4, 1)]
    allocations = scan_allocations(spark.createDataFrame(applied, "id long, amount long, object_id long, receipt_id long"))
    dates = [(1, D(2024, 11, 1)), (2, D(2024, 12, 5)), (3, D(2024, 12, 11))]
    receipts = scan_receipts(spark.createDataFrame(dates, "id long, received_date date"))
    found = [tuple(r) for r in behaviour.time_to_payment_curves(schedule, allocations, receipts, "2024-12-31").orderBy("day").collect()]
    assert found == [(1, 4, 4, 1, 0.75), (1, 10, 2, 1, 0.375)]


def test_segments_are_tight_and_stable(spark, data_dir):
    features = behaviour.payment_features(*jobs.read_ledger(spark, os.path.join(data_dir, "sf0.01")), "2024-12-31").cache()
    found = behaviour.payment_behaviour_segments(features).toPandas()
    assert found.booking_id.is_unique and found.paid_share.between(0, 1).all()
    means = found.groupby("segment").days_late.mean()
    assert list(means.index) == [1, 2, 3, 4] and means.is_monotonic_increasing
    x = np.column_stack([np.log1p(found.days_late), found.paid_share])
    x /= x.std(axis=0)
    within = sum(((x[found.segment == s] - x[found.segment == s].mean(axis=0)) ** 2).sum() for s in range(1, 5))
    assert within <= 0.4 * ((x - x.mean(axis=0)) ** 2).sum()
    # Another tenth of the bookings left out moves few of the others.
    part = behaviour.payment_behaviour_segments(features.where("booking_id % 10 <> 3")).toPandas().merge(found, on="booking_id")
    assert (part.segment_x == part.segment_y).mean() > 0.9


def test_segments_of_few_bookings(spark):
    schema = "booking_id long, days_late double, paid_share double"
    for rows in ([], [(1, 0.0, 1.0)], [(1, 0.0, 1.0), (2, 0.0, 1.0), (3, 9.0, 0.0)]):
        assert behaviour.payment_behaviour_segments(spark.createDataFrame(rows, schema)).count() == len(rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_retyped_receipt_is_found(spark):
    """All pairs of invented receipts are compared directly; many share a booking, an amount and a prefix."""
    chance = random.Random(5)
    rows = []
    for i in range(260):
        text = f"NEFT CR {chance.randrange(10**chance.choice([1, 2, 6, 9]))}" if i % 9 else chance.choice(["", "cash", "Cash é", "UPI 12", None])
        rows.append((i, chance.choice([1, 1, 1, 2, None]), chance.choice([500, 500, 900, None]), D(2024, 1, 1) + dt.timedelta(chance.randrange(40)), text))
        if text and i % 2:
            at = chance.randrange(len(text) + 1)
            changed = chance.choice([text[:at] + text[at + 1 :], text[:at] + "7" + text[at:], text[:at] + "x" + text[at + 1 :], text.upper().replace(" ", "")])
            at = chance.randrange(len(changed) + 1)
            changed = chance.choice([changed, changed[:at] + changed[at + 1 :], changed[:at] + "3" + changed[at:]])
            rows.append((-i, *rows[-1][1:3], rows[-1][3] + dt.timedelta(chance.randrange(-9, 10)), changed))
    receipts = scan_receipts(spark.createDataFrame(rows, "id long, booking_id long, amount long, received_date date, transaction_details string"))
    found = Counter(tuple(r) for r in review.receipt_duplicate_candidates(receipts).collect())
    expected = Counter()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1:3] == b[1:3] and None not in a and None not in b and abs((a[3] - b[3]).days) <= 7:
                n = edits(*(t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", " ")) for t in (a[4], b[4])))
                if n <= 2:
                    expected[a[0], b[0], a[1], a[2], abs((a[3] - b[3]).days), n] += 1
    assert found == expected and len(found) > 100


def test_digits_are_taken_from_a_receipt_once(spark):
    """Not again for each of the many parts that are compared."""
    row = (1, 1, 500, D(2024, 1, 1), "CHQ NO 12")  # invented
    receipts = scan_receipts(spark.createDataFrame([row], "id long, booking_id long, amount long, received_date date, transaction_details string"))
    plan = review.receipt_duplicate_candidates(receipts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 2  # once on each side of the join


def test_snapshot_changes(spark):
    stages = [(1, "A", D(2024, 1, 1), 0, 7)]
    before = [(10, "Invoice", 365000, 1, 20), (11, "Invoice", 100, 1, 20), (12, "Invoice", 365000, 1, 21), (13, "Invoice", 1, 1, 20), (13, "Invoice", 1, 1, 20)]
    after = [(10, "Invoice", 730000, 1, 20), (12, "Invoice", 365000, 1, 21), (13, "Invoice", 1, 1, 20), (14, None, None, None, None)]
    # 365,000 earns 102.5 a day, 121 with tax. Receipt 21 came on time at first and is later dated two days late.
    old = ledger(spark, stages, before, [(20, D(2024, 1, 2), None, 7), (21, D(2024, 1, 1), None, 7)])
    new = ledger(spark, stages, after, [(20, D(2024, 1, 2), None, 7), (21, D(2024, 1, 3), None, 7)])
    assert sorted(map(tuple, review.ledger_snapshot_changes(old, new).collect())) == [
        (10, "changed", 365000, 730000, 121, 242),
        (11, "removed", 100, None, 0, 0),
        (12, "recharged", 365000, 365000, 0, 242),
        (14, "added", None, None, 0, 0),
    ]


def test_snapshot_changes_read_allocations_twice_each(spark):
    """Once to compare them and once to charge them; advances are looked for beforehand."""
    stages, _, receipts = ledger(spark, [(1, "A", D(2024, 1, 1), 0, 7)], [], [(20, D(2024, 1, 3), None, 7)])

    def snapshot(amount):
        values = "id", "'Advance' AS against", f"CAST({amount} AS long) AS amount", "CAST(IF(id = 3, 1, NULL) AS long) AS object_id", "CAST(20 AS long) AS receipt_id"
        return stages, spark.range(3, 5).selectExpr(*values), receipts

    changes = review.ledger_snapshot_changes(snapshot(365000), snapshot(730000))
    assert sorted(map(tuple, changes.collect())) == [(i, "changed", 365000, 730000, 242, 484) for i in (3, 4)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Range (3, 5") == 4


TEXTS = ["", None, " ", "\\", "\\E", "\\N", 'a "quoted", text', '"', "two\nlines", "cr\r\nlf", " outer ", "é – ²", "NULL", "\\0", ","]


def test_median_of_each_plan_and_code(spark):
    rows = [(i, 1, "S01", v) for i, v in enumerate([0, 10, 20, 30, 201, None, -300])] + [(9, None, None, 4), (10, None, None, 41)]
    schedule = scan_schedule(spark.createDataFrame(rows, "id long, payment_schedule_id long, stage string, total_amount long"))
    applied = [(1, -250, 1), (1, -250, 1), (2, 200, 1), (3, 50, 9), (4, 900, None)]
    allocations = scan_allocations(spark.createDataFrame(applied, "id long, amount long, object_id long"))
    found = review.mistyped_amounts(schedule, allocations).where(F.col("kind").isNotNull()).collect()
    assert sorted(map(tuple, found)) == [
        ("allocation", 1, 1, -250, 20), ("allocation", 3, 9, 50, 4), ("stage", 4, 4, 201, 20), ("stage", 6, 6, -300, 20), ("stage", 10, 10, 41, 4)
    ]
