"""Clean ledger tables for report jobs, and the per-booking report kept current.

``publish_ledger`` snapshots the three sources into versioned tables (stages,
allocations with one row per id, receipts); each table is switched to its
new version atomically, so a rerun or a restart after a stop leaves exactly
the same tables.

``refresh_booking_report`` folds a batch of new or changed allocations into
a stored per-booking report. It recomputes only the bookings that the batch
touches and copies the stored rows of all others. The allocations and the
report are written as one new version, so they change together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.interest import default_received_date
from arrears.operators.dedup import distinct_allocations
from arrears.operators.ledger import ADVANCE, STAGE_COLUMNS
from arrears.operators.runtime import stored as saved
from arrears.plans.report import as_of_column, interest_report_by_booking
from arrears.sinks.versioned import publish, publish_together, read_current

LEDGER_TABLES = ["stages", "allocations", "receipts"]
REPORT_TABLE = "booking_report"
ALLOCATION_TABLE = "allocations"


def publish_ledger(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, root: str) -> DataFrame:
    """Publish the three clean tables under ``root``; returns (table, rows) read from them."""
    spark = schedule.sparkSession
    for name, df in zip(LEDGER_TABLES, [schedule, distinct_allocations(allocations), receipts]):
        publish(df, f"{root}/{name}")
    counts = [
        read_current(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("long")
        )
        for name in LEDGER_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def with_booking(allocations: DataFrame, schedule: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add the booking whose report an allocation counts in: its stage's, or its receipt's for an advance."""
    stages = schedule.select(F.col("id").alias("object_id"), F.col("booking_id").alias("_stage_booking"))
    paid = receipts.select(F.col("id").alias("receipt_id"), F.col("booking_id").alias("_receipt_booking"))
    # Few allocations have no stage, and only those are looked up by their receipt.
    applied = allocations.where(F.col("object_id").isNotNull()).join(stages, "object_id", "left")
    others = allocations.where(F.col("object_id").isNull()).join(paid, "receipt_id", "left")
    of_receipt = F.when(F.col("against") == ADVANCE, F.col("_receipt_booking"))
    return applied.select(*allocations.columns, F.col("_stage_booking").alias("booking_id")).unionByName(
        others.select(*allocations.columns, of_receipt.alias("booking_id"))
    )


def _undated_report(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, **kw) -> DataFrame:
    """The per-booking report with raw received dates, so that stored rows don't age."""
    no_date = F.lit(None).cast("date")
    return interest_report_by_booking(
        schedule, allocations.drop("booking_id"), receipts, extra=["receipt_id"], ordered=False, as_of=no_date, **kw
    )


def store_booking_report(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame, root: str, **kw) -> None:
    """Store the allocations (one row per id) and the per-booking report they give."""
    placed = with_booking(distinct_allocations(allocations), schedule, receipts)
    report = _undated_report(schedule, allocations, receipts, **kw)
    publish_together({ALLOCATION_TABLE: placed, REPORT_TABLE: report}, root)


def stored_booking_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The stored report as of a date; rows without a received date show that date."""
    shown = default_received_date(F.col("received_date"), as_of_column(as_of))
    return read_current(spark, root, REPORT_TABLE).withColumn("received_date", shown)


def _within(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    k = keys.select(F.col("booking_id").alias("_k"))
    return df.join(k, df["booking_id"].eqNullSafe(k["_k"]), how)


def refresh_booking_report(
    root: str, batch: DataFrame, schedule: DataFrame, receipts: DataFrame, *, as_of=None, **kw
) -> DataFrame:
    """Merge ``batch`` into the stored allocations by id and replace the touched bookings' rows.

    Touched are the bookings that the batch's allocations count in now or
    counted in before. Rerunning the same batch, also after a stop at any
    point, gives the same rows.
    """
    spark = schedule.sparkSession
    stored = read_current(spark, root, ALLOCATION_TABLE)
    new = saved(with_booking(distinct_allocations(batch), schedule, receipts))
    ids = new.select("id")
    old = stored.join(ids, "id", "left_semi")
    touched = saved(old.select("booking_id").unionByName(new.select("booking_id")).distinct())
    # The report reads the touched bookings' stages and allocations several times, so they are picked out once.
    stages = saved(_within(schedule.select("id", *STAGE_COLUMNS), touched, "left_semi"))
    theirs = saved(_within(stored, touched, "left_semi").join(ids, "id", "left_anti").unionByName(new))
    fresh = _undated_report(stages, theirs, receipts, **kw)
    merged = _within(stored, touched, "left_anti").unionByName(theirs)
    kept = _within(read_current(spark, root, REPORT_TABLE), touched, "left_anti")
    publish_together({ALLOCATION_TABLE: merged, REPORT_TABLE: kept.unionByName(fresh)}, root)
    return stored_booking_report(spark, root, as_of)


# Reference SQL (DuckDB): row counts of the three published tables.
PUBLISH_LEDGER_TABLES_SQL = """
SELECT 'stages' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM payment_schedule
UNION ALL SELECT 'allocations', CAST(count(DISTINCT id) AS BIGINT) FROM receipt_allocations
UNION ALL SELECT 'receipts', CAST(count(*) AS BIGINT) FROM customer_receipts
"""
