"""Streaming jobs: allocations and receipts arriving as files.

Every job keeps its progress in a checkpoint folder, so a restart after a
stop neither loses nor repeats rows. Deduplication by allocation id keeps
every id seen in the state store, because a repeated delivery may arrive at
any time; the queries keep that state in RocksDB, on disk, not in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arrears.functions.interest import interest_amounts
from arrears.operators.dedup import DEDUPLICATE_ALLOCATIONS_SQL, distinct_allocations
from arrears.plans.accounts import is_void
from arrears.plans.report import INTEREST_REPORT_BY_BOOKING_SQL, interest_sql
from arrears.schemas import ALLOCATIONS
from arrears.sinks.ledger_tables import refresh_booking_report, store_booking_report
from arrears.sinks.versioned import current_version, publish
from arrears.sources.tables import scan_allocations, scan_receipts

# Days after the due date from which a payment raises an alert.
ALERT_DAYS = 30
# Days without a payment after which a booking is dormant.
DORMANT_DAYS = 90

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under the folder ``path`` (or of one file), with
    the schema of the files already there."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def allocation_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_allocations(file_stream(spark, path, **kw))


def receipt_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_receipts(file_stream(spark, path, **kw))


def _run(writer: DataStreamWriter, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query with its state in RocksDB; with ``available_now``, wait until it has read what there is."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if available_now:
        query.awaitTermination()
    return query


def dedup_allocations_stream(
    allocations: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each allocation id once to the Parquet table at ``out``."""
    q = (
        allocations.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(q, allocations.sparkSession, available_now)


def daily_collections_stream(
    receipts: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-day receipt counts and amounts current, late receipts included.

    The state holds one row per calendar day, a bounded set, so each micro-batch
    republishes the whole day table atomically.
    """
    daily = (
        receipts.where(F.col("received_date").isNotNull())
        .groupBy(F.col("received_date").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("receipts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table_dir, tag=f"{batch_id:012d}")

    q = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(q, receipts.sparkSession, available_now)


def late_payment_alerts(
    allocations: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    rate: str = "10.25",
) -> DataFrame:
    """Allocations paid ``ALERT_DAYS`` or more after their stage fell due, with their interest."""
    stages = schedule.select(F.col("id").alias("object_id"), "booking_id", "due_date")
    dated = receipts.where(F.col("received_date").isNotNull()).select(F.col("id").alias("receipt_id"), "received_date")
    days = F.datediff("received_date", "due_date").cast("long")
    interest, _, _ = interest_amounts(F.col("amount"), days, rate)
    return (
        allocations.join(stages, "object_id")
        .join(dated, "receipt_id")
        .where(days >= ALERT_DAYS)
        .select(
            F.col("id").alias("allocation_id"),
            F.col("object_id").alias("schedule_id"),
            "booking_id",
            days.alias("days_late"),
            interest.alias("interest"),
        )
    )


def late_payment_alerts_stream(
    allocations: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each late allocation once, as the allocations stream in.

    Stages and receipts are looked up batch by batch, where Spark splits the
    rows of a very busy stage over tasks. Each batch has its own folder
    (``batch=<number>``), which a replay after a stop writes again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        late_payment_alerts(batch, schedule, receipts).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = allocations.dropDuplicates(["id"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(q, schedule.sparkSession, available_now)


def payment_days_stream(receipts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Note on which days each booking paid, as receipts stream in.

    Each batch adds its counts in a folder of its own (``batch=<number>``),
    which a replay after a stop writes again. Counts add up in any order, so
    it doesn't matter how late a receipt is entered.
    """
    paid = receipts.where(F.col("booking_id").isNotNull() & F.col("received_date").isNotNull() & ~is_void(F.col("status")))

    def write(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("booking_id", "received_date").agg(F.count(F.lit(1)).alias("receipts"))
        days.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = paid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(q, receipts.sparkSession, available_now)


def dormant_bookings(payment_days: DataFrame, as_of: dt.date | str, days: int = DORMANT_DAYS) -> DataFrame:
    """Alerts that stand on ``as_of``: bookings without a payment for ``days`` days or more.

    An alert appears once the days have passed and is gone as soon as a
    receipt that fills the gap has streamed in. Payments dated after
    ``as_of`` don't count yet.
    """
    day = F.lit(str(as_of)).cast("date")
    last = payment_days.where(F.col("received_date") <= day).groupBy("booking_id").agg(
        F.max("received_date").alias("last_received"), F.sum("receipts").cast("long").alias("receipts")
    )
    alert = F.date_add("last_received", days)
    return last.where(alert <= day).select("booking_id", "last_received", alert.alias("alert_date"), "receipts")


def booking_report_stream(
    allocations: DataFrame,
    schedule: DataFrame,
    receipts: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    **report_kw,
) -> StreamingQuery:
    """Keep the stored per-booking report current as allocation rows stream in.

    The first micro-batch gives the whole report. Each later one is merged into
    the stored allocations by id and only the bookings it touches are
    recomputed. Replaying a batch after a failure gives the same tables, so a
    restart neither loses nor double counts rows.
    """
    spark = schedule.sparkSession

    def store_without_payments() -> None:
        if current_version(spark, root) is None:
            store_booking_report(schedule, spark.createDataFrame([], ALLOCATIONS), receipts.limit(0), root, **report_kw)

    if not available_now:  # readers find a report before the first payment comes
        store_without_payments()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = distinct_allocations(batch).persist()
        try:
            if not batch.limit(1).count():
                return
            if current_version(spark, root) is None:
                store_booking_report(schedule, batch, receipts, root, **report_kw)
            else:
                refresh_booking_report(root, batch, schedule, receipts, **report_kw)
        finally:
            batch.unpersist()

    q = allocations.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    query = _run(q, spark, available_now)
    if available_now:
        store_without_payments()
    return query


# Reference SQL (DuckDB) for the final state of the streaming jobs: the
# deduplicated table equals the distinct allocation rows, the kept-current
# report equals the per-booking report over the whole tables.
DEDUP_STREAM_SQL = DEDUPLICATE_ALLOCATIONS_SQL
BOOKING_REPORT_STREAM_SQL = INTEREST_REPORT_BY_BOOKING_SQL

DAILY_COLLECTIONS_SQL = """
SELECT recieved_date AS day, CAST(count(*) AS BIGINT) AS receipts, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM customer_receipts WHERE recieved_date IS NOT NULL GROUP BY recieved_date
"""

LATE_PAYMENT_ALERTS_SQL = f"""
SELECT a.id AS allocation_id, a.object_id AS schedule_id, s.booking_id,
  CAST(r.recieved_date - s.due_date AS BIGINT) AS days_late,
  {interest_sql("a.amount", "(r.recieved_date - s.due_date)")[0]} AS interest
FROM (SELECT DISTINCT id, against, amount, object_id, content_type_id, receipt_id FROM receipt_allocations) a
JOIN payment_schedule s ON s.id = a.object_id
JOIN customer_receipts r ON r.id = a.receipt_id
WHERE r.recieved_date IS NOT NULL AND r.recieved_date - s.due_date >= {ALERT_DAYS}
"""

DORMANT_BOOKINGS_SQL = f"""
SELECT booking_id, max(recieved_date) AS last_received, CAST(max(recieved_date) + {DORMANT_DAYS} AS DATE) AS alert_date, count(*) AS receipts
FROM customer_receipts
WHERE booking_id IS NOT NULL AND recieved_date <= DATE '2024-12-31' AND coalesce(lower(trim(status)), '') NOT IN ('bounced', 'cancelled')
GROUP BY booking_id HAVING max(recieved_date) + {DORMANT_DAYS} <= DATE '2024-12-31'
"""
