"""Queries over the shipped ledger tables against their reference SQL in DuckDB."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from arrears import jobs
from arrears.plans import  summaries
from arrears.plans.report import INTEREST_REPORT_BY_BOOKING_SQL, INTEREST_REPORT_SQL

TABLES = ["payment_schedule", "receipt_allocations", "customer_receipts"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    return v


def _folder(data_dir, name):
    return os.path.join(data_dir, name)


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    report = summaries.booking_report_with_plan(*jobs.read_ledger(spark, folder))
    got = {r.payment_schedule_id: r for r in summaries.days_late_quantiles(report).collect()}
    values: dict = {}
    for r in report.where("allocation_id IS NOT NULL AND date_difference IS NOT NULL").collect():
        values.setdefault(r.payment_schedule_id, []).append(r.date_difference)
    assert set(got) == set(values)
    for plan, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[plan].payments == n
        for q, field in [(0.5, "p50"), (0.9, "p90")]:
            v = got[plan][field]
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_bookings_within_five_percent(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    report = summaries.booking_report_with_plan(*jobs.read_ledger(spark, folder))
    got = {r.payment_schedule_id: r.late_bookings for r in summaries.approx_late_bookings_per_project(report).collect()}
    exact: dict = {}
    for r in report.where("date_difference > 0").select("payment_schedule_id", "booking_id").distinct().collect():
        exact.setdefault(r.payment_schedule_id, 0)
        if r.booking_id is not None:
            exact[r.payment_schedule_id] += 1
    assert set(got) == set(exact)
    for plan, n in exact.items():
        assert abs(got[plan] - n) <= 0.05 * n
