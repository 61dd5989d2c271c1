"""The report against a row-by-row model on random ledgers."""

import datetime as dt

import pytest

from arrears.plans.report import REPORT_COLUMNS, interest_report, interest_report_by_booking
from tests.ledgers import ledger
from tests.model import model_report
from tests.random_ledgers import random_ledger

AS_OF = dt.date(2024, 12, 31)
COLS = REPORT_COLUMNS[:7] + REPORT_COLUMNS[8:] + ["schedule_id", "allocation_id"]


def _spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _model_rows(rows, cols):
    return [tuple(r[c] for c in cols) for r in rows]


@pytest.mark.parametrize("seed", range(6))
def test_whole_ledger_matches_model(spark, seed):
    s, a, r = random_ledger(seed, hot=seed % 2 == 0)
    got = _spark_rows(interest_report(*ledger(spark, s, a, r), as_of=AS_OF), COLS)
    assert got == _model_rows(model_report(s, a, r, AS_OF), COLS)


@pytest.mark.parametrize("seed", range(6))
def test_per_booking_matches_model(spark, seed):
    s, a, r = random_ledger(100 + seed, hot=seed % 2 == 1)
    cols = ["booking_id"] + COLS
    got = _spark_rows(interest_report_by_booking(*ledger(spark, s, a, r), as_of=AS_OF), cols)
    assert got == _model_rows(model_report(s, a, r, AS_OF, by_booking=True), cols)


def test_single_booking_per_booking_equals_whole(spark):
    s, a, r = random_ledger(7, bookings=1)
    s = [(i, n, d, p, 1) for (i, n, d, p, _) in s]
    r = [(i, d, t, 1) for (i, d, t, _) in r]
    known = {x[0] for x in r}
    # every advance has a receipt of the one booking
    a = [x for x in a if not (x[3] is None and x[1] == "Advance") or x[4] in known]
    whole = _spark_rows(interest_report(*ledger(spark, s, a, r), as_of=AS_OF), COLS)
    per = _spark_rows(interest_report_by_booking(*ledger(spark, s, a, r), as_of=AS_OF), COLS)
    assert whole == per


def test_empty_schedule_gives_no_rows_same_schema(spark):
    s, a, r = random_ledger(3)
    full = interest_report(*ledger(spark, s, a, r), as_of=AS_OF)
    empty = interest_report(*ledger(spark, [], a, r), as_of=AS_OF)
    assert empty.count() == 0
    assert empty.schema == full.schema


def test_repartitioned_inputs_give_same_rows(spark):
    s, a, r = random_ledger(11, stages=30, allocations=80, hot=True)
    sch, al, rc = ledger(spark, s, a, r)
    base = _spark_rows(interest_report(sch, al, rc, as_of=AS_OF), COLS)
    again = _spark_rows(interest_report(sch.repartition(5), al.repartition(7), rc.repartition(3), as_of=AS_OF), COLS)
    assert base == again
