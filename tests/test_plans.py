"""Physical plans stay on the JVM, keep filters at the scan and avoid single-task steps."""

import io
from contextlib import redirect_stdout

import datetime as dt

from pyspark.sql import functions as F

from arrears.operators.ledger import ledger_rows, unapplied_advances
from arrears.plans.report import interest_report, interest_report_by_booking
from tests.ledgers import AS_OF, golden, ledger


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_per_booking_report_has_no_nested_loop(spark):
    plan = _plan(interest_report_by_booking(*golden(spark), as_of=AS_OF))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_advances_are_looked_for_and_dated_once(spark):
    """Not again wherever the per-booking ledger uses them."""
    day = dt.date(2024, 1, 1)
    s, _, r = ledger(spark, [(1, "Roof", day, 9, 7), (2, "Roof", day, 9, 8)], [], [(5, day, "Loan", 7)])
    paid = F.when(F.col("id") == 3, 1).cast("long").alias("object_id")
    a = spark.range(3, 5).select("id", F.lit("Advance").alias("against"), F.lit(6).cast("long").alias("amount"), paid, F.lit(5).cast("long").alias("receipt_id"))
    rows = ledger_rows(s, a, r, by_booking=True)
    assert sorted((x.schedule_id, x.allocation_id or 0) for x in rows.collect()) == [(1, 3), (1, 4), (2, 0)]
    # Once for the payments of stages and once for the stages without any.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Range (3, 5") == 2


def test_advance_filter_reaches_the_scan(spark, data_dir):
    from arrears.sources import load_receipt_allocations

    plan = _plan(unapplied_advances(load_receipt_allocations(spark, f"{data_dir}/sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(f in pushed[0] for f in ["IsNull(object_id)", "EqualTo(against,Advance)"])
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "ReadSchema: struct<id:bigint,against:string,amount:bigint,object_id:bigint," in plan


def test_balance_windows_are_partitioned_by_block(spark):
    plan = _plan(interest_report(*golden(spark), as_of=AS_OF), "extended")
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "_blk" in line or "_g0" in line.split("windowspecdefinition(")[1].split(",")[0]
