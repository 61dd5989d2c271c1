"""Pair stages with the allocations paid against them.

A stage pairs with every allocation whose ``object_id`` is its id, and with
every unapplied advance (NULL ``object_id``, kind exactly ``Advance``); a
stage with no pair keeps one row with a NULL allocation. Allocations that
are neither vanish. Receipt dates and types are attached to the allocations
before any fan-out, so no receipt id is repeated once per stage.

In the whole-ledger form every advance pairs with every stage. That output
is stages × advances rows by definition; the advance side is broadcast only
when a count proves it small. In the per-booking form an advance pairs only
with the stages of its receipt's booking, an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.dedup import distinct_allocations
from arrears.operators.runtime import BROADCAST_MAX_ROWS, bounded, counted, stored

# The allocation kind that marks an amount held unapplied.
ADVANCE = "Advance"

LEDGER_TYPES = [
    ("schedule_id", "bigint"),
    ("stage_name", "string"),
    ("due_date", "date"),
    ("total_paid_amount", "bigint"),
    ("booking_id", "bigint"),
    ("payment_schedule_id", "bigint"),
    ("allocation_id", "bigint"),
    ("amount", "bigint"),
    ("receipt_id", "bigint"),
    ("received_date", "date"),
    ("customer_receipt_type", "string"),
]
LEDGER_COLUMNS = [c for c, _ in LEDGER_TYPES]
# What the ledger reads of a stage, besides its id.
STAGE_COLUMNS = ["stage_name", "due_date", "total_paid_amount", "booking_id", "payment_schedule_id"]


def is_unapplied_advance(against: Column, object_id: Column, collation: str | None = None) -> Column:
    """True for an unapplied advance, false otherwise (never NULL)."""
    kind = against if collation is None else F.collate(against, collation)
    return object_id.isNull() & (kind == F.lit(ADVANCE)).eqNullSafe(F.lit(True))


def advance_filter(against: Column, object_id: Column, collation: str | None = None) -> Column:
    """The same test written so that a Parquet scan can apply it."""
    kind = against if collation is None else F.collate(against, collation)
    return object_id.isNull() & (kind == F.lit(ADVANCE))


def stage_keys(schedule: DataFrame) -> DataFrame:
    """The stage columns the report reads, with the stage id as ``schedule_id``."""
    return schedule.select(F.col("id").alias("schedule_id"), *STAGE_COLUMNS)


def attach_receipts(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocations with their receipt's date, type and booking (NULL when the receipt is missing).

    A left join keyed on the receipt id; a receipt shared by many allocations
    is a skewed key on the large side, which adaptive execution splits.
    """
    r = receipts.select(
        F.col("id").alias("receipt_id"),
        "received_date",
        "customer_receipt_type",
        F.col("booking_id").alias("receipt_booking_id"),
    )
    a = allocations.select(F.col("id").alias("allocation_id"), "amount", "object_id", "receipt_id")
    return a.join(r, "receipt_id", "left")


def unapplied_advances(allocations: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct advances not applied to any stage."""
    pred = advance_filter(F.col("against"), F.col("object_id"), collation)
    return distinct_allocations(allocations.where(pred))


def dated_advances(allocations: DataFrame, receipts: DataFrame, collation: str | None = None) -> tuple[DataFrame, int]:
    """Unapplied advances with their receipts attached, and how many there are.

    Advances are rare, so when a count proves them few only the receipts they
    name are looked up (a broadcast semi-join over the receipts scan) instead
    of shuffling every receipt to date them.
    """
    advances, n = counted(unapplied_advances(allocations, collation))
    if n <= BROADCAST_MAX_ROWS:
        wanted = advances.where(F.col("receipt_id").isNotNull()).select(F.col("receipt_id").alias("id")).distinct()
        receipts = F.broadcast(receipts.join(F.broadcast(wanted), "id", "left_semi"))
    return attach_receipts(advances, receipts).drop("object_id"), n


def match_allocations(stages: DataFrame, dated: DataFrame) -> DataFrame:
    """Equi arm: each stage with the allocations whose ``object_id`` is its id, whatever their kind."""
    return dated.join(stages, F.col("object_id") == F.col("schedule_id"), "inner").select(*LEDGER_COLUMNS)


def fan_out_advances(stages: DataFrame, advances: DataFrame, by_booking: bool = False) -> DataFrame:
    """Keyless arm: every unapplied advance against every stage, or only its own booking's stages.

    ``advances`` is broadcast only when a count proves it small.
    """
    if by_booking:
        advances = advances.where(F.col("receipt_booking_id").isNotNull())
        advances, _ = bounded(advances)
        fan = stages.join(advances, stages["booking_id"] == advances["receipt_booking_id"], "inner")
    else:
        advances, _ = bounded(advances)
        fan = stages.crossJoin(advances)
    return fan.select(*LEDGER_COLUMNS)


def unpaired_stages(stages: DataFrame, applied: DataFrame, advances: DataFrame, by_booking: bool = False) -> DataFrame:
    """Stages with no pair at all, each padded to one ledger row with a NULL allocation.

    In the whole ledger this applies only when there is no unapplied advance
    (any advance pairs with every stage); the caller checks that.
    """
    paid_ids = applied.select(F.col("object_id").alias("schedule_id")).distinct()
    unpaired = stages.join(paid_ids, "schedule_id", "left_anti")
    if by_booking:
        adv_bookings = (
            advances.where(F.col("receipt_booking_id").isNotNull())
            .select(F.col("receipt_booking_id").alias("booking_id"))
            .distinct()
        )
        unpaired = unpaired.join(adv_bookings, "booking_id", "left_anti")
    typed = dict(LEDGER_TYPES)
    return unpaired.select(
        *[F.col(c) if c in unpaired.columns else F.lit(None).cast(typed[c]).alias(c) for c in LEDGER_COLUMNS]
    )


def ledger_rows(
    schedule: DataFrame,
    allocations: DataFrame,
    receipts: DataFrame,
    *,
    by_booking: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """One row per (stage, allocation) pair, plus a NULL-allocation row per unpaired stage.

    This is the left outer join of stages with allocations on "``object_id`` is
    the stage id, or the allocation is an unapplied advance", rewritten as the
    union of its two arms (which can never both hold) plus the unpaired
    stages, so neither arm needs a nested-loop join over all allocations.
    ``received_date`` is the receipt's raw date (NULL when the receipt is
    missing); nothing is filled yet.
    """
    stages = stage_keys(schedule)
    applied = distinct_allocations(allocations.where(F.col("object_id").isNotNull()))
    matched = match_allocations(stages, attach_receipts(applied, receipts))
    # The few advances are used in several places; stored, they are looked for and dated only once.
    advances, n_advances = dated_advances(stored(unapplied_advances(allocations, collation)), receipts, collation)
    advances = stored(advances)
    fan = fan_out_advances(stages, advances, by_booking)
    rows = matched.unionByName(fan)
    if by_booking or n_advances == 0:
        # In the whole ledger any advance pairs with every stage, so no stage is unpaired.
        rows = rows.unionByName(unpaired_stages(stages, applied, advances, by_booking))
    return rows
