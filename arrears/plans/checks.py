"""Ledger checks: defects that change or threaten the interest report.

Each check is a plain join or aggregation over the ledger tables. Lookups
against stages and receipts use their unique ids; allocation-side keys may
be skewed (one bulk stage, one busy receipt), which the map-side partial
aggregation and adaptive skew-join splitting absorb.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations
from arrears.operators.ledger import is_unapplied_advance, unapplied_advances
from arrears.operators.running import running_balance

# Quarantine reasons, in the order they are listed.
REASONS = ["no_stage", "unknown_stage", "unknown_receipt", "null_amount"]

# The ten integrity checks, in report order.
CHECKS = [
    "repeated_allocation_rows",
    "allocations_no_stage",
    "allocations_unknown_stage",
    "allocations_unknown_receipt",
    "allocations_null_amount",
    "unallocated_advances",
    "stages_null_stage_name",
    "stages_null_due_date",
    "stages_null_total_paid",
    "receipts_null_received_date",
]

BAD_STATUSES = ["bounced", "cancelled"]


def _flagged(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    stage_ids = schedule.select(F.col("id").alias("_sid"), F.lit(True).alias("_stage_known"))
    receipt_ids = receipts.select(F.col("id").alias("_rid"), F.lit(True).alias("_receipt_known"))
    a = distinct_allocations(allocations)
    return (
        a.join(stage_ids, a["object_id"] == stage_ids["_sid"], "left")
        .join(receipt_ids, a["receipt_id"] == receipt_ids["_rid"], "left")
        .select(
            F.col("id").alias("allocation_id"),
            "object_id",
            "receipt_id",
            "amount",
            "against",
            F.coalesce("_stage_known", F.lit(False)).alias("_stage_known"),
            F.coalesce("_receipt_known", F.lit(False)).alias("_receipt_known"),
        )
    )


def _reasons(flagged: DataFrame) -> DataFrame:
    reason = F.array_compact(
        F.array(
            F.when(
                F.col("object_id").isNull() & ~is_unapplied_advance(F.col("against"), F.col("object_id")),
                F.lit("no_stage"),
            ),
            F.when(F.col("object_id").isNotNull() & ~F.col("_stage_known"), F.lit("unknown_stage")),
            F.when(~F.col("_receipt_known"), F.lit("unknown_receipt")),
            F.when(F.col("amount").isNull(), F.lit("null_amount")),
        )
    )
    return flagged.select("allocation_id", F.explode(reason).alias("reason"), "object_id", "receipt_id", "amount")


def orphan_allocations(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per (allocation, reason) for allocations the report drops or cannot date."""
    return _reasons(_flagged(schedule, allocations, receipts))


def integrity_counts(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """All ten defect counts, zero when absent, as (check, count)."""
    spark = schedule.sparkSession
    repeated = allocations.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("v")).select(
        F.lit("repeated_allocation_rows").alias("check"), "v"
    )
    reasons = (
        _reasons(_flagged(schedule, allocations, receipts))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.concat(F.lit("allocations_"), F.col("reason")).alias("check"), "v")
    )
    advances = unapplied_advances(allocations).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("unallocated_advances").alias("check"), "v"
    )
    stage_stats = schedule.agg(
        F.count(F.when(F.col("stage_name").isNull(), 1)).alias("stages_null_stage_name"),
        F.count(F.when(F.col("due_date").isNull(), 1)).alias("stages_null_due_date"),
        F.count(F.when(F.col("total_paid_amount").isNull(), 1)).alias("stages_null_total_paid"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).alias("v"))
                    for c in ["stages_null_stage_name", "stages_null_due_date", "stages_null_total_paid"]
                ]
            )
        ).alias("s")
    ).select("s.check", "s.v")
    receipt_stats = receipts.agg(F.count(F.when(F.col("received_date").isNull(), 1)).alias("v")).select(
        F.lit("receipts_null_received_date").alias("check"), "v"
    )
    found = repeated.unionByName(reasons).unionByName(advances).unionByName(stage_stats).unionByName(receipt_stats)
    all_checks = spark.createDataFrame([(i, c) for i, c in enumerate(CHECKS)], "ord int, check string")
    return (
        F.broadcast(all_checks)
        .join(found, "check", "left")
        .select("ord", "check", F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("count"))
        .orderBy("ord")
        .drop("ord")
    )


def enforce_thresholds(counts: DataFrame, thresholds: dict[str, int], mode: str = "fail") -> list[str]:
    """Compare the ten counts (a ten-row table) with per-check limits; fail or warn on excess."""
    breaches = [
        f"{r['check']}: {r['count']} > {thresholds[r['check']]}"
        for r in counts.collect()
        if r["check"] in thresholds and r["count"] > thresholds[r["check"]]
    ]
    if breaches and mode == "fail":
        raise ValueError("ledger integrity check failed: " + "; ".join(breaches))
    for b in breaches:
        warnings.warn("ledger integrity: " + b, stacklevel=2)
    return breaches


def receipt_allocation_mismatch(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts whose amount differs from the sum of their allocations."""
    alloc = (
        distinct_allocations(allocations)
        .where(F.col("receipt_id").isNotNull())
        .groupBy("receipt_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("allocated_amount"))
    )
    r = receipts.select(F.col("id").alias("receipt_id"), F.col("amount").alias("receipt_amount"))
    return (
        r.join(alloc, "receipt_id", "inner")
        .select(
            "receipt_id",
            "receipt_amount",
            "allocated_amount",
            (F.col("receipt_amount") - F.col("allocated_amount")).alias("difference"),
        )
        .where(F.col("receipt_amount").isNull() | (F.col("difference") != 0))
    )


def stage_paid_mismatch(schedule: DataFrame, allocations: DataFrame) -> DataFrame:
    """Stages whose recorded paid-to-date amount disagrees with their allocations."""
    alloc = (
        distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
        .groupBy(F.col("object_id").alias("schedule_id"))
        .agg(F.sum("amount").alias("_sum"))
    )
    s = schedule.select(F.col("id").alias("schedule_id"), "booking_id", "total_paid_amount")
    allocated = F.coalesce(F.col("_sum"), F.lit(0)).cast("long")
    return (
        s.join(alloc, "schedule_id", "left")
        .select("schedule_id", "booking_id", "total_paid_amount", allocated.alias("allocated_amount"))
        .where(F.col("total_paid_amount").isNull() | (F.col("total_paid_amount") != F.col("allocated_amount")))
        .withColumn("difference", F.col("total_paid_amount") - F.col("allocated_amount"))
    )


def cross_booking_allocations(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocations applying one booking's receipt to another booking's stage."""
    a = distinct_allocations(allocations.where(F.col("object_id").isNotNull() & F.col("receipt_id").isNotNull()))
    s = schedule.select(F.col("id").alias("object_id"), F.col("booking_id").alias("stage_booking_id"))
    r = receipts.select(F.col("id").alias("receipt_id"), F.col("booking_id").alias("receipt_booking_id"))
    return (
        a.join(s, "object_id")
        .join(r, "receipt_id")
        .where(
            F.col("stage_booking_id").isNotNull()
            & F.col("receipt_booking_id").isNotNull()
            & (F.col("stage_booking_id") != F.col("receipt_booking_id"))
        )
        .select(
            F.col("id").alias("allocation_id"),
            F.col("object_id").alias("schedule_id"),
            "stage_booking_id",
            "receipt_id",
            "receipt_booking_id",
            "amount",
        )
    )


def bounced_receipt_allocations(schedule: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocations the report counts although their receipt bounced or was cancelled."""
    bad = receipts.where(F.lower(F.trim(F.col("status"))).isin(BAD_STATUSES)).select(
        F.col("id").alias("receipt_id"), "status"
    )
    a = distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
    stage_ids = schedule.select(F.col("id").alias("object_id"))
    return (
        a.join(bad, "receipt_id")
        .join(stage_ids, "object_id", "left_semi")
        .select(
            F.col("id").alias("allocation_id"),
            F.col("object_id").alias("schedule_id"),
            "receipt_id",
            "status",
            "amount",
        )
    )


def receipts_without_allocations(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts no allocation row refers to."""
    referenced = allocations.where(F.col("receipt_id").isNotNull()).select(F.col("receipt_id").alias("id")).distinct()
    return receipts.join(referenced, "id", "left_anti").select(
        F.col("id").alias("receipt_id"), "booking_id", "amount", "received_date", "status"
    )


def late_entered_receipts(receipts: DataFrame, lag_days: int = 30) -> DataFrame:
    """Receipts entered more than ``lag_days`` after they were received."""
    lag = F.datediff("created_on", "received_date").cast("long")
    return receipts.where(
        F.col("created_on").isNotNull() & F.col("received_date").isNotNull() & (lag > lag_days)
    ).select(F.col("id").alias("receipt_id"), "received_date", "created_on", lag.alias("lag"))


def stale_stage_balances(schedule: DataFrame) -> DataFrame:
    """Stages whose stored balance is not total amount minus amount paid."""
    expected = F.col("total_amount") - F.col("total_paid_amount")
    return schedule.where(
        F.col("total_amount").isNotNull()
        & F.col("total_paid_amount").isNotNull()
        & F.col("total_balance_amount").isNotNull()
        & (F.col("total_balance_amount") != expected)
    ).select(F.col("id").alias("schedule_id"), "total_balance_amount", expected.alias("expected_balance"))


def allocation_reversals(allocations: DataFrame) -> DataFrame:
    """Each negative allocation with the earlier allocations it may cancel.

    A candidate has a smaller id, the same stage and receipt, and the
    opposite amount. Rather than pairing rows, each (stage, receipt, size)
    group is walked in id order and the positive rows seen so far are
    counted, with the skew-safe running operator; the earliest candidate is
    the group's smallest positive id when any positive precedes the row.
    """
    a = distinct_allocations(allocations).select("id", "object_id", "receipt_id", "amount")
    keyed = a.where(F.col("object_id").isNotNull() & F.col("receipt_id").isNotNull() & (F.col("amount") != 0)).select(
        "id",
        "object_id",
        "receipt_id",
        "amount",
        F.abs("amount").alias("size"),
        (F.col("amount") > 0).cast("long").alias("_pos"),
        F.lit(0).cast("long").alias("_zero"),
    )
    walked = running_balance(
        keyed,
        [F.col("object_id"), F.col("receipt_id"), F.col("size")],
        ["id"],
        opening="_zero",
        amount="_pos",
    ).where(F.col("amount") < 0)
    first_pos = (
        keyed.where(F.col("_pos") == 1)
        .groupBy("object_id", "receipt_id", "size")
        .agg(F.min("id").alias("_first"))
    )
    found = walked.join(first_pos, ["object_id", "receipt_id", "size"], "left").select(
        F.col("id").alias("allocation_id"),
        "amount",
        (-F.col("balance")).cast("long").alias("candidates"),
        F.when(F.col("balance") < 0, F.col("_first")).alias("earliest_candidate"),
    )
    rest = a.where(
        (F.col("amount") < 0) & (F.col("object_id").isNull() | F.col("receipt_id").isNull())
    ).select(
        F.col("id").alias("allocation_id"),
        "amount",
        F.lit(0).cast("long").alias("candidates"),
        F.lit(None).cast("long").alias("earliest_candidate"),
    )
    return found.unionByName(rest)


def advances_with_receipts(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Unapplied advances with their receipt's booking and date (NULL if the receipt is missing)."""
    r = receipts.select(F.col("id").alias("receipt_id"), "booking_id", "received_date")
    return (
        unapplied_advances(allocations)
        .join(r, "receipt_id", "left")
        .select("id", "amount", "receipt_id", "booking_id", "received_date")
    )


# Reference SQL (DuckDB) for the checks, over the raw source tables.
_DISTINCT_ALLOCATIONS = "(SELECT DISTINCT id, against, amount, object_id, content_type_id, receipt_id FROM receipt_allocations)"

ORPHAN_ALLOCATIONS_SQL = f"""
WITH a AS {_DISTINCT_ALLOCATIONS},
f AS (
  SELECT a.*, s.id IS NOT NULL AS stage_known, r.id IS NOT NULL AS receipt_known
  FROM a LEFT JOIN payment_schedule s ON s.id = a.object_id LEFT JOIN customer_receipts r ON r.id = a.receipt_id
)
SELECT id AS allocation_id, 'no_stage' AS reason, object_id, receipt_id, amount FROM f
  WHERE object_id IS NULL AND against IS DISTINCT FROM 'Advance'
UNION ALL SELECT id, 'unknown_stage', object_id, receipt_id, amount FROM f WHERE object_id IS NOT NULL AND NOT stage_known
UNION ALL SELECT id, 'unknown_receipt', object_id, receipt_id, amount FROM f WHERE NOT receipt_known
UNION ALL SELECT id, 'null_amount', object_id, receipt_id, amount FROM f WHERE amount IS NULL
"""

INTEGRITY_COUNTS_SQL = f"""
WITH o AS ({ORPHAN_ALLOCATIONS_SQL}),
v AS (
  SELECT 'repeated_allocation_rows' AS "check", count(*) - count(DISTINCT id) AS n FROM receipt_allocations
  UNION ALL SELECT 'allocations_' || reason, count(*) FROM o GROUP BY reason
  UNION ALL SELECT 'unallocated_advances', count(DISTINCT id) FROM receipt_allocations
    WHERE object_id IS NULL AND against = 'Advance'
  UNION ALL SELECT 'stages_null_stage_name', count(*) FILTER (WHERE Stage_name IS NULL) FROM payment_schedule
  UNION ALL SELECT 'stages_null_due_date', count(*) FILTER (WHERE due_date IS NULL) FROM payment_schedule
  UNION ALL SELECT 'stages_null_total_paid', count(*) FILTER (WHERE total_paid_amount IS NULL) FROM payment_schedule
  UNION ALL SELECT 'receipts_null_received_date', count(*) FILTER (WHERE recieved_date IS NULL) FROM customer_receipts
),
k AS (SELECT unnest([{", ".join(repr(c) for c in CHECKS)}]) AS "check")
SELECT k."check", CAST(coalesce(v.n, 0) AS BIGINT) AS "count" FROM k LEFT JOIN v ON v."check" = k."check"
"""

RECEIPT_ALLOCATION_MISMATCH_SQL = f"""
WITH a AS (SELECT receipt_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS allocated_amount
           FROM {_DISTINCT_ALLOCATIONS} t WHERE receipt_id IS NOT NULL GROUP BY receipt_id)
SELECT r.id AS receipt_id, r.amount AS receipt_amount, a.allocated_amount,
       CAST(r.amount - a.allocated_amount AS BIGINT) AS difference
FROM customer_receipts r JOIN a ON a.receipt_id = r.id
WHERE r.amount IS NULL OR r.amount <> a.allocated_amount
"""

STAGE_PAID_MISMATCH_SQL = f"""
WITH a AS (SELECT object_id, sum(amount) AS s FROM {_DISTINCT_ALLOCATIONS} t
           WHERE object_id IS NOT NULL GROUP BY object_id)
SELECT s.id AS schedule_id, s.booking_id, s.total_paid_amount,
       CAST(coalesce(a.s, 0) AS BIGINT) AS allocated_amount,
       CAST(s.total_paid_amount - coalesce(a.s, 0) AS BIGINT) AS difference
FROM payment_schedule s LEFT JOIN a ON a.object_id = s.id
WHERE s.total_paid_amount IS NULL OR s.total_paid_amount <> coalesce(a.s, 0)
"""

CROSS_BOOKING_ALLOCATIONS_SQL = f"""
SELECT a.id AS allocation_id, a.object_id AS schedule_id, s.booking_id AS stage_booking_id,
       a.receipt_id, r.booking_id AS receipt_booking_id, a.amount
FROM {_DISTINCT_ALLOCATIONS} a JOIN payment_schedule s ON s.id = a.object_id
JOIN customer_receipts r ON r.id = a.receipt_id
WHERE s.booking_id IS NOT NULL AND r.booking_id IS NOT NULL AND s.booking_id <> r.booking_id
"""

BOUNCED_RECEIPT_ALLOCATIONS_SQL = f"""
SELECT a.id AS allocation_id, a.object_id AS schedule_id, a.receipt_id, r.status, a.amount
FROM {_DISTINCT_ALLOCATIONS} a JOIN customer_receipts r ON r.id = a.receipt_id
WHERE a.object_id IN (SELECT id FROM payment_schedule)
  AND lower(trim(r.status)) IN ('bounced', 'cancelled')
"""

RECEIPTS_WITHOUT_ALLOCATIONS_SQL = """
SELECT id AS receipt_id, booking_id, amount, recieved_date AS received_date, status
FROM customer_receipts r
WHERE NOT EXISTS (SELECT 1 FROM receipt_allocations a WHERE a.receipt_id = r.id)
"""

LATE_ENTERED_RECEIPTS_SQL = """
SELECT id AS receipt_id, recieved_date AS received_date, created_on,
       CAST(created_on - recieved_date AS BIGINT) AS lag
FROM customer_receipts
WHERE created_on IS NOT NULL AND recieved_date IS NOT NULL AND created_on - recieved_date > 30
"""

STALE_STAGE_BALANCES_SQL = """
SELECT id AS schedule_id, total_balance_amount, total_amount - total_paid_amount AS expected_balance
FROM payment_schedule
WHERE total_amount IS NOT NULL AND total_paid_amount IS NOT NULL AND total_balance_amount IS NOT NULL
  AND total_balance_amount <> total_amount - total_paid_amount
"""

ALLOCATION_REVERSALS_SQL = f"""
WITH a AS {_DISTINCT_ALLOCATIONS}
SELECT n.id AS allocation_id, n.amount, CAST(count(p.id) AS BIGINT) AS candidates,
       min(p.id) AS earliest_candidate
FROM a n LEFT JOIN a p
  ON p.id < n.id AND p.object_id = n.object_id AND p.receipt_id = n.receipt_id AND p.amount = -n.amount
WHERE n.amount < 0
GROUP BY n.id, n.amount
"""

UNALLOCATED_ADVANCES_SQL = f"""
SELECT a.id, a.amount, a.receipt_id, r.booking_id, r.recieved_date AS received_date
FROM {_DISTINCT_ALLOCATIONS} a LEFT JOIN customer_receipts r ON r.id = a.receipt_id
WHERE a.object_id IS NULL AND a.against = 'Advance'
"""
